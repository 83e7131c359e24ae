"""Anchors: bucket keys shared by identical byte windows that change only every few dozen bytes.

A window's anchor is its minimizer: the smallest hash of its `ANCHOR_BYTES`-byte substrings. It
depends only on the window's content, and adjacent windows usually share it, so a whole span of
text can be shuffled to a bucket for little more than the cost of one window.
"""

from typing import NamedTuple

import numpy as np

from tallyard.llm.arrays import GOLDEN_GAMMA, run_offsets, mix64, is_run_start
from tallyard.llm.suffix_sort import sliding_uint64_words

ANCHOR_BYTES = 24

# Repetitive text can keep the same anchor indefinitely, so split spans at about this many windows.
MAX_SPAN_WINDOWS = 128

_CHUNK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class AnchorSpans(NamedTuple):
    """Spans of consecutive windows within a text that share an anchor.

    `start` is relative to the start of the text. Two windows in a span can be equal only if the
    span is `periodic`, meaning that it contains its anchor more than once.
    """

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def find_anchor_spans(data: np.ndarray, offsets: np.ndarray, width: int) -> AnchorSpans:
    """Group all `width`-byte windows of the texts into spans that share an anchor."""
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, len(data) - width + 1, _CHUNK_WINDOWS):
        positions, hashes = _find_minimizers(
            data[chunk_start : chunk_start + _CHUNK_WINDOWS + width - 1], width
        )
        change_points.append(chunk_start + positions)
        anchors.append(hashes)
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    window_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    splits = np.sort(np.concatenate([change_points, offsets, window_ends]))
    splits = splits[is_run_start(splits)]
    text_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
    valid = np.flatnonzero(splits[:-1] < window_ends[text_idx])
    text_idx = text_idx[valid]
    anchor = anchors[np.searchsorted(change_points, splits[valid], "right") - 1]
    start = splits[valid] - offsets[text_idx]
    end = splits[valid + 1] - offsets[text_idx]

    bounds = run_offsets(
        text_idx, anchor, _assign_piece_numbers(text_idx, anchor, start)
    )
    first, last = bounds[:-1], bounds[1:] - 1
    return AnchorSpans(
        text=text_idx[first],
        start=start[first],
        n_windows=end[last] - start[first],
        anchor=mix64(anchor[first]).view(np.int64),
        periodic=last > first,
    )


def hash_windows(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the full contents of each window."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, width - 8, 8), width - 8]:
        hashes = mix64(hashes ^ words[starts + offset])
    return hashes


def _assign_piece_numbers(
    text_idx: np.ndarray, anchor: np.ndarray, start: np.ndarray
) -> np.ndarray:
    bounds = run_offsets(text_idx, anchor)
    return (start - np.repeat(start[bounds[:-1]], np.diff(bounds))) // MAX_SPAN_WINDOWS


def _find_minimizers(chunk: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the leftmost minimizer moves, and its hash at each."""
    words = sliding_uint64_words(chunk)
    n_substrings = len(chunk) - ANCHOR_BYTES + 1
    hashes = np.zeros(n_substrings, np.uint64)
    for offset in range(0, ANCHOR_BYTES, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[offset : offset + n_substrings]
        hashes *= GOLDEN_GAMMA

    minimizers = (hashes & ~_POSITION_MASK) | np.arange(n_substrings, dtype=np.uint64)
    n_covered = 1
    substrings_per_window = width - ANCHOR_BYTES + 1
    while n_covered < substrings_per_window:
        step = min(n_covered, substrings_per_window - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    positions = np.flatnonzero(is_run_start(minimizers))
    return positions, hashes[minimizers[positions] & _POSITION_MASK]
