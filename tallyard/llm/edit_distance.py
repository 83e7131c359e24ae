"""Vectorised bounded edit distance checks for batches of string pairs."""

import numpy as np

from tallyard.llm.arrays import mix64

MAX_EDITS = 30


def bigram_parities(chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute 64 bigram parity bits for each non-empty string. One edit flips at most four bits."""
    prev_chars = np.roll(chars, 1).astype(np.uint64)
    prev_chars[offsets[:-1]] = 0
    bits = np.uint64(1) << (mix64(prev_chars << np.uint64(32) | chars) >> np.uint64(58))
    return np.bitwise_xor.reduceat(bits, offsets[:-1])


def within_edit_distance(
    chars: np.ndarray,
    offsets: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Check whether each pair of strings, given by index, has Levenshtein distance <= `max_edits`.

    Strips the common prefix and suffix, then runs Myers's bit-parallel algorithm on a diagonal band
    of 2 * max_edits + 1 cells (Hyyro, 2003), which fits in a machine word at any string length.
    """
    lengths = np.diff(offsets)
    swap = lengths[left_idx] < lengths[right_idx]
    longer = np.where(swap, right_idx, left_idx)
    shorter = np.where(swap, left_idx, right_idx)
    length_diff = lengths[longer] - lengths[shorter]
    prefix_len = _common_run_length(
        chars, offsets[longer], offsets[shorter], lengths[shorter], 1
    )
    longer_last = offsets[longer + 1] - 1
    shorter_last = offsets[shorter + 1] - 1
    suffix_len = _common_run_length(
        chars, longer_last, shorter_last, lengths[shorter] - prefix_len, -1
    )
    n_columns = lengths[shorter] - prefix_len - suffix_len
    row_starts = offsets[longer] + prefix_len
    column_starts = offsets[shorter] + prefix_len

    band = np.arange(-max_edits, max_edits + 1)
    bit_values = 1 << (band + max_edits)
    band_mask = (1 << len(band)) - 1
    upper_mask = (1 << max_edits) - 1
    vert_pos = np.full(len(left_idx), band_mask ^ upper_mask)
    vert_neg = np.full(len(left_idx), upper_mask)
    # The distance on the last cell's diagonal never decreases, so pairs over the limit exit early.
    distance = length_diff.copy()
    active = np.arange(len(left_idx))
    for column in range(n_columns.max(initial=0)):
        is_active = (distance[active] <= max_edits) & (column < n_columns[active])
        active = active[is_active]
        vert_pos = vert_pos[is_active]
        vert_neg = vert_neg[is_active]
        if not len(active):
            break
        row = column + band
        equal = chars.take(row_starts[active, None] + row, mode="clip")
        equal = (equal == chars[column_starts[active] + column, None]) & (row >= 0)
        matches = equal @ bit_values
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
        distance[active] += 1 - (diag_zero >> (max_edits + length_diff[active]) & 1)
    return distance <= max_edits


def _common_run_length(
    chars: np.ndarray,
    left_pos: np.ndarray,
    right_pos: np.ndarray,
    max_len: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Count consecutive matching characters from each pair of positions, up to `max_len`."""
    match_len = np.zeros(len(left_pos), np.int64)
    active, stride = np.arange(len(left_pos)), 8
    while len(active):
        steps = direction * (match_len[active, None] + np.arange(stride))
        left_chars = chars.take(left_pos[active, None] + steps, mode="clip")
        right_chars = chars.take(right_pos[active, None] + steps, mode="clip")
        run_len = np.logical_and.accumulate(left_chars == right_chars, axis=1).sum(1)
        match_len[active] += run_len
        active = active[(run_len == stride) & (match_len[active] < max_len[active])]
        stride = min(2 * stride, max(8, (1 << 20) // (len(active) + 1)))
    return np.minimum(match_len, max_len)
