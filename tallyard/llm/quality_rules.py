"""Text metrics and heuristic quality rules for any language with space-delimited words."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    is_run_start,
    segment_sums,
)
from tallyard.llm.texts import CharacterTable, binary_array, code_points, utf8_bytes

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW_WORDS = 8


class Rule(NamedTuple):
    """A named predicate over the `text` and `METRICS` columns, true for each text to reject."""

    name: str
    rejects: Callable[[pa.RecordBatch], np.ndarray]


def compute_metrics(texts: pa.Array) -> pa.RecordBatch:
    """Return the texts with their `METRICS`. Words are delimited by ASCII whitespace.

    `word_chars` counts characters in words, `n_dup_lines` counts non-blank lines that duplicate an
    earlier line, and `n_repeat_words` counts words covered by an 8-gram that occurs more than once.
    """
    data, offsets = utf8_bytes(texts)
    word_ids, word_offsets, n_spaces = _encode_words(texts)
    symbol_positions = np.flatnonzero(_IS_SYMBOL.take(data))
    return pa.record_batch(
        {
            "text": texts,
            "n_words": np.diff(word_offsets),
            "word_chars": pc.utf8_length(texts).to_numpy() - n_spaces,
            "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(word_ids, word_offsets),
        }
    )


def fails_base_filter(metrics: pa.RecordBatch) -> np.ndarray:
    """Flag texts that are too short or too repetitive, which are rejected before any rule runs."""
    n_words = metrics["n_words"].to_numpy()
    n_repeated = metrics["n_repeat_words"].to_numpy()
    return (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as dense integer codes."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids (disjoint across texts), and per-text word offsets and whitespace counts."""
    data, offsets = utf8_bytes(texts)
    in_word = ~_IS_SPACE.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    word_offsets = np.searchsorted(starts, offsets)
    vocab_ids = _factorize(binary_array(data[in_word], lengths_to_offsets(lengths)))
    word_ids = _factorize(
        parent_indices(np.diff(word_offsets)) * len(starts) + vocab_ids
    )
    return (
        word_ids,
        word_offsets,
        np.diff(offsets) - segment_sums(lengths, word_offsets),
    )


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count words in repeated 8-grams by prefix doubling, pruning unique n-grams at each step."""
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.arange(len(word_ids))
    ngram_ids = word_ids
    width = 1
    while True:
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
        if width == _WINDOW_WORDS:
            break
        id_by_start = np.full(len(word_ids) + width, -1)
        id_by_start[starts] = ngram_ids
        starts = starts[
            (id_by_start[starts + width] >= 0) & (starts + width < text_ends[starts])
        ]
        ngram_ids = _factorize(
            id_by_start[starts] * len(word_ids) + id_by_start[starts + width]
        )
        width *= 2
    is_covered = np.zeros(len(word_ids), bool)
    for i in range(width):
        is_covered[starts + i] = True
    return segment_sums(is_covered, offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = line_lists.value_parent_indices().to_numpy()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )
    keys = np.sort((text_indices << 32 | _factorize(lines))[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _per_word_ratio(docs: pa.RecordBatch, counts: np.ndarray | pa.Array) -> np.ndarray:
    return np.asarray(counts) / np.maximum(docs["n_words"].to_numpy(), 1)


def _line_ratio(
    docs: pa.RecordBatch, predicate: Callable[[pa.Array], pa.Array]
) -> np.ndarray:
    line_lists = pc.split_pattern(docs["text"], "\n")
    matches = predicate(pc.ascii_trim_whitespace(line_lists.flatten())).to_numpy(
        zero_copy_only=False
    )
    return (
        segment_sums(matches, line_lists.offsets.to_numpy())
        / line_lists.value_lengths().to_numpy()
    )


def _make_character_ratio(
    predicate: Callable[[str], bool],
) -> Callable[[pa.RecordBatch], np.ndarray]:
    table = CharacterTable(predicate)

    def compute_ratio(docs: pa.RecordBatch) -> np.ndarray:
        characters, offsets = code_points(docs["text"])
        return segment_sums(table(characters), offsets) / np.maximum(
            docs["word_chars"].to_numpy(), 1
        )

    return compute_ratio


_uppercase_ratio = _make_character_ratio(str.isupper)
_letter_ratio = _make_character_ratio(str.isalpha)


def _has_abnormal_word_length(docs: pa.RecordBatch) -> np.ndarray:
    mean_length = _per_word_ratio(docs, docs["word_chars"])
    return (mean_length < 2.5) | (mean_length > 15)


def _has_excess_duplicate_lines(docs: pa.RecordBatch) -> np.ndarray:
    n_lines = pc.count_substring(docs["text"], "\n").to_numpy() + 1
    return docs["n_dup_lines"].to_numpy() > np.maximum(0.3 * n_lines, 1)


def _has_dominant_word(docs: pa.RecordBatch) -> np.ndarray:
    word_ids, offsets, _ = _encode_words(docs["text"])
    max_counts = np.zeros(len(docs), np.int64)
    np.maximum.at(
        max_counts, parent_indices(np.diff(offsets)), np.bincount(word_ids)[word_ids]
    )
    return _per_word_ratio(docs, max_counts) > 0.3


def _has_excess_consecutive_repeats(docs: pa.RecordBatch) -> np.ndarray:
    word_ids, offsets, _ = _encode_words(docs["text"])
    return _per_word_ratio(docs, segment_sums(~is_run_start(word_ids), offsets)) > 0.3


def _make_frequency_check(
    substring: str, max_per_word: float
) -> Callable[[pa.RecordBatch], np.ndarray]:
    return (
        lambda docs: _per_word_ratio(docs, pc.count_substring(docs["text"], substring))
        > max_per_word
    )


def _is_bullet(lines: pa.Array) -> pa.Array:
    return pc.match_substring_regex(lines, r"^[-*•·]\s")


def _ends_with_ellipsis(lines: pa.Array) -> pa.Array:
    return pc.or_(pc.ends_with(lines, "..."), pc.ends_with(lines, "…"))


RULES = (
    Rule("symbols", lambda docs: _per_word_ratio(docs, docs["n_symbols"]) > 0.1),
    Rule("word_length", _has_abnormal_word_length),
    Rule("repeated_lines", _has_excess_duplicate_lines),
    Rule("dominant_word", _has_dominant_word),
    Rule("stutter", _has_excess_consecutive_repeats),
    Rule("capitals", lambda docs: _uppercase_ratio(docs) > 0.35),
    Rule("few_letters", lambda docs: _letter_ratio(docs) < 0.5),
    Rule("exclamations", _make_frequency_check("!", 0.3)),
    Rule("broken_encoding", _make_frequency_check("�", 0.05)),
    Rule("bullet_lines", lambda docs: _line_ratio(docs, _is_bullet) > 0.9),
    Rule("ellipsis_lines", lambda docs: _line_ratio(docs, _ends_with_ellipsis) > 0.5),
)
