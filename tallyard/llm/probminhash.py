"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

Probability Jaccard (Moulton and Jiang, 2018) extends Jaccard similarity to weighted sets, and
equals it when all weights are the same. A shingle that occurs n times has weight 1 + ln(n).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
    segment_sums,
)
from tallyard.llm.texts import tokenize_lower_case

# When few shingles remain active, each draws several arrivals per pass, up to this many in total.
_ARRIVALS_PER_PASS = 4096


class Shingles(NamedTuple):
    """Distinct shingle hashes, sorted within each text, with their weights and per-text offsets."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def build_weighted_shingles(texts: pa.Array, n_words: int) -> Shingles:
    """Build shingles of `n_words` words. A shorter text yields one, or none if it has no words."""
    words = tokenize_lower_case(texts)
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(lengths + n_words)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], lengths)] = words.hashes
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    starts = concat_ranges(padded_offsets[:-1], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(n_words):
        hashes = mix64(hashes + padded_hashes[starts + i])

    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    runs = run_offsets(parent_indices(counts), hashes)
    return Shingles(
        hashes[runs[:-1]], 1 + np.log(np.diff(runs)), np.searchsorted(runs, offsets)
    )


def compute_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute 16-bit signature slots per text. Slots match with probability equal to similarity.

    Implements ProbMinHash1a (Ertl, 2020). Each shingle seeds a Poisson process with its weight as
    the rate. Arrivals are assigned to random slots, and each slot keeps the earliest. A shingle is
    pruned once its arrival time exceeds that of every slot of its text, usually on the first pass.
    """
    n_texts = len(shingles.offsets) - 1
    min_arrivals = np.full((n_texts, n_slots), np.inf)
    slot_hashes = np.zeros(n_texts * n_slots, np.uint64)
    seeds = shingles.hashes
    weights = shingles.weights
    text_indices = parent_indices(np.diff(shingles.offsets))
    last_arrivals, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        n_draws = min(max(1, _ARRIVALS_PER_PASS // len(seeds)), 4 * n_slots)
        steps = (
            np.arange(n_drawn + 1, n_drawn + n_draws + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        draws = mix64(steps[:, None] + seeds)
        uniform = ((draws >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
        slots = text_indices * n_slots + (
            (draws.view(np.int64) & 0xFFFFFF) * n_slots >> 24
        )
        intervals = -np.log(uniform) / weights
        intervals[0] += last_arrivals
        arrivals = np.cumsum(intervals, axis=0) if n_draws > 1 else intervals
        np.minimum.at(min_arrivals.ravel(), slots.ravel(), arrivals.ravel())
        is_earliest = arrivals == min_arrivals.ravel()[slots]
        slot_hashes[slots[is_earliest]] = draws[is_earliest]

        active = np.flatnonzero(arrivals[-1] < min_arrivals.max(1)[text_indices])
        seeds = seeds[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_arrivals = arrivals[-1, active]
        n_drawn = n_drawn + n_draws
    return mix64(slot_hashes).astype(np.uint16).reshape(n_texts, n_slots)


def probability_jaccard(shingles: Shingles, x_index: int, y_index: int) -> float:
    """Return the exact similarity of two texts: sum over shared i of 1 / Σj max(xj / xi, yj / yi)."""
    x_slice, y_slice = (slice(*shingles.offsets[i : i + 2]) for i in (x_index, y_index))
    _, x_shared, y_shared = np.intersect1d(
        shingles.hashes[x_slice],
        shingles.hashes[y_slice],
        assume_unique=True,
        return_indices=True,
    )
    x = shingles.weights[x_slice][x_shared]
    y = shingles.weights[y_slice][y_shared]
    # After sorting by x / y, the maximum is the y term for j <= i and the x term for j > i.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = shingles.weights[x_slice].sum() - np.cumsum(x)
    y_prefix_sum = shingles.weights[y_slice].sum() - y.sum() + np.cumsum(y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def similarity_upper_bounds(
    shingles: Shingles, x_index: int, y_indices: np.ndarray
) -> np.ndarray:
    """Return upper bounds on one text's similarity to others, exact when no shingle repeats."""
    x_slice = slice(*shingles.offsets[x_index : x_index + 2])
    x_hashes = shingles.hashes[x_slice]
    x_weights = shingles.weights[x_slice]
    lengths = shingles.offsets[y_indices + 1] - shingles.offsets[y_indices]
    y_positions = concat_ranges(shingles.offsets[y_indices], lengths)
    offsets = lengths_to_offsets(lengths)
    x_positions = np.searchsorted(x_hashes[:-1], shingles.hashes[y_positions])
    is_shared = x_hashes[x_positions] == shingles.hashes[y_positions]
    y_weights = shingles.weights[y_positions]
    x_overlap = (
        segment_sums(x_weights[x_positions] * is_shared, offsets) / x_weights.sum()
    )
    y_overlap = segment_sums(y_weights * is_shared, offsets) / segment_sums(
        y_weights, offsets
    )
    product = x_overlap * y_overlap
    return product / np.maximum(x_overlap + y_overlap - product, 1e-12)
