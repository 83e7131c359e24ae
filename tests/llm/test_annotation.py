"""Tests for the operators that label, score or encode each document."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyard.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from tallyard.llm.language_id import (
    identify_languages,
    train_language_model,
    with_language_spans,
)
from tallyard.llm.license_templates import FAMILY_NAMES, NOTICES
from tallyard.llm.licenses import scan_licenses
from tallyard.llm.quality import CascadeStep, apply_cascade, order_rules, plan_cascade
from tallyard.llm.quality_rules import METRICS, RULES, Rule
from tallyard.llm.queries import TOKENIZER_FILE, load_default_vocabulary
from tallyard.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    make_corpus_df,
    with_conflicting_columns,
    with_edge_case_rows,
)

# Synthetic placeholders for insults.
INSULTS = ["grubnik", "grubnok", "zarfle", "plonkus"]


def index_by_text(result_df, input_rows):
    result_rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(input_rows)
    return {row.text: row for row in result_rows}


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(0)
    examples = [
        (generate_text(rng, 40, lang), lang) for lang in ["aa"] * 60 + ["bb", "cc"] * 15
    ]
    examples += [(None, "aa"), ("", "bb"), (generate_text(rng, 40), None)]
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return train_language_model(docs_df, docs_per_language=20)


def test_identifies_language_of_unseen_texts(spark, language_model):
    rng = random.Random(1)
    expected = {
        generate_text(rng, rng.randint(8, 200), lang): lang
        for lang in list(SYLLABLES) * 30
    }
    mixed_text = generate_text(rng, 5000, "aa") + " " + generate_text(rng, 15_000, "cc")
    rows = with_edge_case_rows([*expected, mixed_text])
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows), "score", "lang")
    results = index_by_text(identify_languages(docs_df, language_model), rows)

    assert {text: results[text].lang_pred for text in expected} == expected
    assert results[mixed_text].lang_pred == "cc"
    assert results[mixed_text].lang_scores["aa"] == pytest.approx(0.21, abs=0.05)
    for text in EDGE_CASE_TEXTS:
        has_letter = any(character.isalpha() for character in text or "")
        assert (results[text].lang_pred != "und", results[text].score > 0) == (
            has_letter,
            has_letter,
        )


def test_language_spans_cover_text_and_track_language_changes(spark, language_model):
    rng = random.Random(2)
    aa_text = generate_text(rng, 80, "aa") + " "
    bb_text = generate_text(rng, 80, "bb")
    rows = list(enumerate([None, aa_text + bb_text]))
    results = index_by_text(
        with_language_spans(make_corpus_df(spark, rows), language_model), rows
    )
    spans = results[aa_text + bb_text].lang_spans
    labels = np.repeat(
        [span.lang for span in spans], [span.end - span.start for span in spans]
    )
    expected = np.repeat(["aa", "bb"], [len(aa_text.encode()), len(bb_text.encode())])
    assert (labels == expected).mean() > 0.9
    assert results[None].lang_spans == []


def test_language_is_undetermined_without_training_labels(spark):
    model = train_language_model(
        make_corpus_df(spark, []).selectExpr("*", "'aa' AS lang")
    )
    [row] = identify_languages(
        make_corpus_df(spark, [(1, "some words")]), model
    ).collect()
    assert (row.lang_pred, row.score, row.lang_scores) == ("und", 0.0, {})
    assert identify_languages(make_corpus_df(spark, []), model).collect() == []


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(3)
    fragments = "GNU general Public license MIT apache cc BY é İ".split() + [
        "gnu general public"
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice([" ", " ", "-\n", "_", ""])
            for _ in range(n)
        )
        for n in [*range(60), 30_000]
    ]
    rows = with_edge_case_rows(texts)
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, rows), "words", "votes", "licenses"
    )
    for text, row in index_by_text(
        scan_licenses(docs_df, FAMILY_NAMES, indexed_words=2), rows
    ).items():
        lowercase_text = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        expected_matches = [
            (start, template.label)
            for start in range(len(words))
            for template in FAMILY_NAMES
            if words[start : start + len(template.text.split())]
            == template.text.split()
        ]
        assert [(match.word, match.label) for match in row.licenses] == expected_matches
        assert (row.n_words, row.words, row.votes) == (len(words), "mine", "mine")


def test_license_matching_allows_rewording_but_requires_key_phrases(spark):
    notice = NOTICES[0].text
    reworded = "Read me. " + notice.replace(
        "any person", "each natural or legal person"
    )
    negated = notice.replace("is hereby granted", "is hereby not granted")
    rows = list(enumerate([notice, reworded, negated, "Licensed under CC BY-NC 4.0."]))
    results = index_by_text(scan_licenses(make_corpus_df(spark, rows)), rows)
    labels = [[match.label for match in results[text].licenses] for _, text in rows]
    assert labels == [["mit"], ["mit"], [], ["cc-by", "cc-by-nc"]]
    assert (
        0.7
        < results[reworded].licenses[0].score
        < results[notice].licenses[0].score
        < 1
    )
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []


def test_encode_decode_round_trip(spark):
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    rows = with_edge_case_rows(
        ["It's  one<|endoftext|> two", generate_text(random.Random(4), 60_000, "bb")]
    )
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows), "token_ids")
    vocabulary = load_default_vocabulary()
    round_trip_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    for text, row in index_by_text(round_trip_df, rows).items():
        assert (
            row.token_ids
            == reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (text or "")
    assert encode_texts(make_corpus_df(spark, []), vocabulary).collect() == []

    edge_case_ids = [[], [127], [64, 172, 253, 65], [50256, 99_999]]
    tokens_df = spark.createDataFrame(
        list(zip([*edge_case_ids, None, [None]])), "token_ids array<int>"
    )
    decoded = [
        row.decoded
        for row in decode_tokens(tokens_df.coalesce(1), vocabulary).collect()
    ]
    assert decoded == [
        reference_tokenizer.decode(ids, skip_special_tokens=False)
        for ids in edge_case_ids
    ] + ["", ""]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def generate_toxic_text(rng, n_words):
    words = generate_text(rng, n_words).split() + rng.choices(INSULTS, k=3)
    return " ".join(rng.sample(words, len(words)))


def test_detects_toxic_passages_in_unseen_texts_of_any_length(spark):
    rng = random.Random(5)
    training_texts = [
        generate_toxic_text(rng, 50) if n % 5 == 0 else generate_text(rng, 50)
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        make_corpus_df(spark, with_edge_case_rows(training_texts)),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )

    passages = [
        "Zarfle ther PLONKUS zarfle " * 2 + "grubnok",
        "grubnik, " * 6 + "grubnek",
    ]
    long_text = " ".join(
        [
            generate_text(rng, 20_000),
            passages[0],
            generate_text(rng, 20_000),
            passages[1],
        ]
    )
    toxic_texts = [generate_toxic_text(rng, 80) for _ in range(20)]
    clean_texts = [generate_text(rng, n) for n in [80] * 20 + [40_000]]
    rows = with_edge_case_rows([*toxic_texts, *clean_texts, long_text])
    results = index_by_text(
        score_toxicity(
            with_conflicting_columns(make_corpus_df(spark, rows), "score"), model
        ),
        rows,
    )
    assert all(0.5 < results[text].score <= 1 for text in [*toxic_texts, long_text])
    assert all(0 <= results[text].score < 0.1 for text in clean_texts + EDGE_CASE_TEXTS)
    significant_spans = [
        span for span in results[long_text].toxic_passages if span.p_value < 0.05
    ]
    for passage, span in zip(passages, significant_spans, strict=True):
        assert (
            passage in long_text[span.start : span.end] and span.end - span.start < 2000
        )


def test_detects_no_toxicity_without_training_labels(spark):
    empty_df = make_corpus_df(spark, [])
    model = train_toxicity_model(empty_df, empty_df.selectExpr("doc_id", "1 AS toxic"))
    [row] = score_toxicity(make_corpus_df(spark, [(1, INSULTS[0])]), model).collect()
    assert (row.score, row.toxic_passages) == (0.1, [])
    assert score_toxicity(empty_df, model).collect() == []


def test_cascade_filters_low_quality_text_regardless_of_rule_order(spark):
    rng = random.Random(6)
    clean_texts = [
        generate_text(rng, n, lang) for lang in SYLLABLES for n in (20, 100, 30_000)
    ]
    words = generate_text(rng, 60).split()
    low_quality_texts = [
        " | ".join(words),
        " ".join(words).upper(),
        "! ".join(words),
        " spam ".join(words),
    ]
    low_quality_texts += [
        " ".join(map(str, range(1000, 1040))),
        "".join(f"- {w} {w}s\n" for w in words),
    ]
    low_quality_texts += [" ".join(sorted(words * 3))]
    rows = with_edge_case_rows(
        [*clean_texts, *low_quality_texts, generate_text(rng, 19), "again and " * 30]
    )
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows), "kept", "n_words")
    cascade = plan_cascade(docs_df)
    assert {step.rule for step in cascade} == set(RULES) and cascade[0].selectivity > 0

    for steps in (cascade, cascade[::-1]):
        for text, row in index_by_text(apply_cascade(docs_df, steps), rows).items():
            assert {name: row[name] for name in METRICS} == plain.compute_text_metrics(
                text
            )
            assert (row.kept, bool(row.rejected_by)) == (
                text in clean_texts,
                text in low_quality_texts,
            )
            assert row.base_failed == (text not in clean_texts + low_quality_texts)
    empty_df = make_corpus_df(spark, [])
    assert apply_cascade(empty_df, plan_cascade(empty_df)).collect() == []


def test_orders_rules_by_marginal_rejections_per_unit_cost():
    rules = [
        Rule(name, None) for name in ("broad", "cheap", "covered by cheap", "idle")
    ]
    steps = order_rules(
        rules, [10, 1, 2, 0.5], {0b0001: 30, 0b0110: 10, 0b0010: 10, 0: 50}
    )
    assert [step.rule.name for step in steps] == [
        "cheap",
        "broad",
        "idle",
        "covered by cheap",
    ]
    assert [step.selectivity for step in steps] == [0.2, 0.375, 0, 0]


def test_cascade_short_circuits_after_first_rejection(spark):
    reject_all_rule = Rule("all", lambda docs: np.ones(len(docs), bool))
    steps = [
        CascadeStep(rule, 0, 0)
        for rule in (reject_all_rule, Rule("fails", lambda docs: 1 / 0))
    ]
    [row] = apply_cascade(
        make_corpus_df(spark, [(1, generate_text(random.Random(7), 50))]), steps
    ).collect()
    assert row.rejected_by == "all"
