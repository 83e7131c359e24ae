"""Test the executor-side algorithms against reference implementations, without a Spark session."""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyard.llm import gru
from tallyard.llm.anchors import find_anchor_spans
from tallyard.llm.bpe import encode_block
from tallyard.llm.edit_distance import bigram_parities, within_edit_distance
from tallyard.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    build_weighted_shingles,
)
from tallyard.llm.quality_rules import METRICS, compute_metrics
from tallyard.llm.queries import TOKENIZER_FILE, load_default_vocabulary
from tallyard.llm.suffix_sort import rank_suffixes, sliding_uint64_words
from tallyard.llm.texts import code_points, tokenize_lower_case, utf8_bytes
from tallyard.llm.toxicity import find_maximal_segments
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


def random_strings(seed, alphabet, count, max_length):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def test_words_and_hashes_map_one_to_one():
    texts = random_strings(1, "abAéÉ1 ,", 200, 30)
    words = tokenize_lower_case(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    assert np.diff(words.offsets).tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(itertools.chain(*expected), words.hashes.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes.tolist()))


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in gru.init_weights(3, 2, rng).items()}
    symbols = rng.integers(4, size=(6, 5))
    labels = rng.integers(2, size=5)
    symbols[4:, 1] = symbols[:2, 2] = gru.PADDING
    _, gradients = gru.loss_and_gradients(weights, symbols, labels)
    for name, values in weights.items():
        delta = rng.normal(size=values.shape) * 1e-6
        loss_plus, loss_minus = (
            gru.loss_and_gradients(
                weights | {name: values + sign * delta}, symbols, labels
            )[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize("depth", [8, 17, 100])
def test_deep_shallow_suffix_sort_matches_naive_sort(depth):
    rng = random.Random(depth)
    parts = [bytes(rng.choices([0, 1, 128, 255], k=n)) for n in (3, 20, 45, 70, 130)]
    text = b"".join(rng.choices(parts, k=150)) + b"a" * 300
    starts = np.arange(len(text) - depth + 1)
    words = sliding_uint64_words(np.frombuffer(text, np.uint8))
    ranks = rank_suffixes(words, starts, np.full(len(starts), depth), starts % 2)
    suffixes = [(start % 2, text[start : start + depth]) for start in starts.tolist()]
    rank_by_suffix = {
        suffix: rank for rank, suffix in reversed(list(enumerate(sorted(suffixes))))
    }
    assert ranks.tolist() == [rank_by_suffix[suffix] for suffix in suffixes]


def test_spans_cover_each_window_once_and_equal_windows_share_an_anchor():
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    texts = ["", "a" * 700, "x" * 99, passage, generate_text(rng, 9000) + passage]
    texts += ["ab c" * 30, "y" * 100]
    spans = find_anchor_spans(*utf8_bytes(pa.array(texts)), 100)
    anchors, seen = {}, []
    for text_idx, start, n_windows, anchor, is_periodic in zip(*spans):
        windows = [
            texts[text_idx][pos : pos + 100] for pos in range(start, start + n_windows)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert is_periodic or len(set(windows)) == len(windows)
        seen += [(text_idx, pos) for pos in range(start, start + n_windows)]
    assert seen == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 99)
    ]


@pytest.mark.parametrize("limit", [0, 1, 2, 4])
def test_banded_edit_distance_matches_full_matrix_reference(limit):
    strings = ["z" + string for string in random_strings(limit, "abé", 90, 9)]
    strings += [string[::-1] for string in strings[:30]]
    left_idx, right_idx = np.array(
        list(itertools.combinations(range(len(strings)), 2))
    ).T
    characters, offsets = code_points(pa.array(strings))
    pairs = itertools.combinations(strings, 2)
    distances = np.array([plain.edit_distance(*pair) for pair in pairs])
    assert (
        within_edit_distance(characters, offsets, left_idx, right_idx, limit)
        == (distances <= limit)
    ).all()
    parities = bigram_parities(characters, offsets)
    assert (
        np.bitwise_count(parities[left_idx] ^ parities[right_idx]) <= 4 * distances
    ).all()


def test_probability_jaccard_is_exact_bounded_and_estimated_without_bias():
    texts = [text for text in random_strings(3, ["a ", "b ", "c "], 14, 40) if text]
    shingles = build_weighted_shingles(pa.array(texts), 2)
    signatures = compute_signatures(shingles, 2000)
    for i, j in itertools.combinations(range(len(texts)), 2):
        expected = plain.probability_jaccard(texts[i], texts[j], 2)
        assert probability_jaccard(shingles, i, j) == pytest.approx(expected)
        assert similarity_upper_bounds(shingles, i, np.array([j]))[0] >= expected - 1e-9
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.05
        )


def test_signature_is_independent_of_other_texts_in_batch():
    rng = random.Random(4)
    texts = [generate_text(rng, n) for n in (0, 1, 30, 6000)]
    batch_signatures = compute_signatures(
        build_weighted_shingles(pa.array(texts), 5), 125
    )
    for text, signature in zip(texts, batch_signatures):
        assert (
            compute_signatures(build_weighted_shingles(pa.array([text]), 5), 125)[0]
            == signature
        ).all()


def test_linear_scan_finds_all_maximal_segments():
    rng = random.Random(5)
    for _ in range(300):
        scores = [rng.uniform(-1.2, 1) for _ in range(rng.randint(0, 25))]
        prefix_sums = [0, *itertools.accumulate(scores)]
        positive_idx = [i for i, score in enumerate(scores) if score > 0]
        segments = find_maximal_segments(
            [prefix_sums[i] for i in positive_idx],
            [prefix_sums[i + 1] for i in positive_idx],
        )
        assert [
            (positive_idx[first], positive_idx[last] + 1) for first, last in segments
        ] == plain.best_segments(scores)


def test_bpe_token_ids_match_tokenizers_library():
    fragments = [
        *"aast'' \n\t1.!é漢😀 \u0085 \x1c²",
        "re",
        "ll",
        "  ",
        "<|endoftext|>",
        "<|",
    ]
    texts = random_strings(6, fragments, 3000, 25) + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    texts += [
        "a" * 5001,
        "=" * 777 + " " * 99,
        "<|endof",
        "text|>",
        generate_text(random.Random(6), 5000),
    ]
    texts += [
        f"a{chr(code)}1 "
        for code in range(128, 0x32000, 97)
        if not 0xD800 <= code < 0xE000
    ]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    vocabulary = load_default_vocabulary()
    assert encode_block(pa.array(texts), vocabulary).to_pylist() == expected
    assert encode_block(pa.array(["", ""]), vocabulary).to_pylist() == [[], []]


def test_quality_metrics_match_reference():
    texts = random_strings(7, ["a ", "a ", "a ", "é ", "\n", "#|", " ", "\r"], 400, 60)
    texts += [f"{text}\n{text[:50]}" for text in texts[:100]]
    metrics = compute_metrics(pa.array(texts)).select(METRICS).to_pylist()
    assert metrics == [plain.compute_text_metrics(text) for text in texts]
    assert any(row["n_repeat_words"] and row["n_dup_lines"] for row in metrics)
    assert compute_metrics(pa.array([""])).select(METRICS).to_pylist() == [
        plain.compute_text_metrics("")
    ]
