"""Deep-shallow suffix sorting, based on Manzini and Ferragina (2004).

Suffixes are grouped by their first two bytes, then sorted on later bytes with multikey quicksort.
Groups still tied at a shallow depth share long prefixes and are finished with blind tries, which
compare each suffix with only one other. Both phases are vectorised across all groups and read eight
bytes at a time.
"""

import numpy as np

from tallyard.llm.arrays import concat_ranges, run_offsets

SHALLOW_DEPTH = 16

# Larger groups continue with quicksort past the shallow depth until they are small enough.
MAX_TRIE_SIZE = 16

_WORD_BYTES = 8
_NO_DIFFERENCE = -1


def sliding_uint64_words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64, which preserves sort order."""
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def rank_suffixes(
    words: np.ndarray, starts: np.ndarray, depths: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return each suffix's rank in the suffix array. Suffixes equal up to their depth tie.

    `words` is `sliding_uint64_words` of the text. Suffixes sort by `buckets`, numbered from 0, and
    then by their first `depths` bytes. Depths must be at least eight and constant within a bucket.
    """
    ranks = _rank_by_two_bytes(words[starts], buckets)
    deep_idx = _multikey_quicksort(words, starts, depths, ranks)
    deep_idx = deep_idx[np.argsort(ranks[deep_idx])]
    ranks[deep_idx] += _BlindTries(
        words, starts[deep_idx], depths[deep_idx], run_offsets(ranks[deep_idx])
    ).ranks()
    return ranks


def _rank_by_two_bytes(first_words: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Rank suffixes by bucket and first two bytes, which avoids most quicksort passes."""
    keys = buckets.astype(np.int64) << 16 | (first_words >> np.uint64(48)).view(
        np.int64
    )
    order = np.argsort(keys)
    bounds = run_offsets(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.repeat(bounds[:-1], np.diff(bounds))
    return ranks


def _multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, depths: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Refine `ranks` in place and return the suffixes that still need trie sorting.

    Suffixes of equal rank form a group. Each pass partitions every group three ways around a pivot
    word, and the suffixes equal to the pivot advance to their next word.
    """
    suffixes = np.random.default_rng(0).permutation(len(starts))
    rank, position = ranks[suffixes], starts[suffixes]
    last_word_start = position + depths[suffixes] - _WORD_BYTES
    deep_start = position + SHALLOW_DEPTH
    pivots = np.empty(len(starts), np.uint64)
    pivot_idx = np.empty(len(starts), np.int64)
    deep_suffixes = [suffixes[:0]]
    while len(suffixes):
        word = words[np.minimum(position, last_word_start)]
        pivots[rank], pivot_idx[rank] = word, np.arange(len(suffixes))
        pivot, group = pivots[rank], 3 * pivot_idx[rank]
        is_equal, is_greater = word == pivot, word > pivot
        partition = group + is_equal + 2 * is_greater
        sizes = np.bincount(partition, minlength=3 * len(suffixes))
        rank = (
            rank
            + sizes[group] * (is_equal | is_greater)
            + sizes[group + 1] * is_greater
        )
        position = position + _WORD_BYTES * is_equal
        ranks[suffixes] = rank

        size = sizes[partition]
        is_unresolved = (size > 1) & (position < last_word_start + _WORD_BYTES)
        is_deep = is_unresolved & (position >= deep_start) & (size <= MAX_TRIE_SIZE)
        deep_suffixes.append(suffixes[is_deep])
        active = np.flatnonzero(is_unresolved & ~is_deep)
        suffixes = suffixes[active]
        rank = rank[active]
        position = position[active]
        last_word_start = last_word_start[active]
        deep_start = deep_start[active]
    return np.concatenate(deep_suffixes)


class _BlindTries:
    """A binary blind trie for each group of suffixes. Internal nodes store only a bit position.

    With n suffixes, node i is the leaf of suffix i, node n + i is the internal node created by
    inserting it, and node 2n + g is the sentinel parent of the root of group g.
    """

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        depths: np.ndarray,
        group_offsets: np.ndarray,
    ):
        self.words = words
        self.starts = starts
        self.depths = depths
        self.n = n = len(starts)
        sizes = np.diff(group_offsets)
        self.head = 2 * n + np.repeat(np.arange(len(sizes)), sizes)
        self.children = np.zeros((2 * n + len(sizes), 2), np.int64)
        self.children[2 * n :, 0] = group_offsets[:-1]
        self.bit = np.full(2 * n, np.iinfo(np.int64).max)
        self.leaves = np.ones(2 * n, np.int64)
        insertion_order = concat_ranges(0, sizes)
        for step in range(1, sizes.max(initial=0)):
            self._insert(np.flatnonzero(insertion_order == step))

    def ranks(self) -> np.ndarray:
        """Return, for each suffix, the number of smaller suffixes in its group."""
        n_smaller = np.zeros(self.n, np.int64)
        self._descend(np.arange(self.n), n_smaller)
        return n_smaller

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert one suffix into each of several tries."""
        bit = self._first_difference(suffixes, self._descend(suffixes))
        stop_bit = np.where(bit == _NO_DIFFERENCE, np.iinfo(np.int64).max, bit)
        parent, side = self.head[suffixes], np.zeros(len(suffixes), np.int64)
        node = self.children[parent, side]
        while len(active := np.flatnonzero(self.bit[node] < stop_bit)):
            visited = node[active]
            self.leaves[visited] += 1
            parent[active], side[active] = visited, self._bit_of(
                suffixes[active], self.bit[visited]
            )
            node[active] = self.children[visited, side[active]]

        differs = bit != _NO_DIFFERENCE
        self.leaves[node[~differs]] += 1
        suffixes, bit, parent, side, node = (
            array[differs] for array in (suffixes, bit, parent, side, node)
        )
        branch = self.n + suffixes
        leaf_side = self._bit_of(suffixes, bit)
        self.bit[branch], self.leaves[branch] = bit, self.leaves[node] + 1
        self.children[branch, leaf_side], self.children[branch, 1 - leaf_side] = (
            suffixes,
            node,
        )
        self.children[parent, side] = branch

    def _descend(
        self, suffixes: np.ndarray, n_smaller: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf each suffix reaches, counting leaves to its left in `n_smaller` if given."""
        node = self.children[self.head[suffixes], 0]
        while len(active := np.flatnonzero(node >= self.n)):
            internal = node[active]
            side = self._bit_of(suffixes[active], self.bit[internal])
            if n_smaller is not None:
                n_smaller[active] += side * self.leaves[self.children[internal, 0]]
            node[active] = self.children[internal, side]
        return node

    def _bit_of(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        word = self.words[self.starts[suffixes] + bits // 8].view(np.int64)
        return (word >> (63 - bits % 8)) & 1

    def _first_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the first differing bit of each suffix pair, starting at the shallow depth."""
        depths = self.depths[left, None]
        offsets = np.minimum(
            np.arange(SHALLOW_DEPTH, depths.max(), _WORD_BYTES), depths - _WORD_BYTES
        )
        diff = self.words.take(self.starts[left, None] + offsets)
        diff ^= self.words.take(self.starts[right, None] + offsets)
        first_mismatch = np.arange(len(left)), (diff != 0).argmax(1)
        bits = 8 * offsets[first_mismatch] + _count_leading_zeros(diff[first_mismatch])
        return np.where(diff[first_mismatch], bits, _NO_DIFFERENCE)


def _count_leading_zeros(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> np.uint64(shift))
    return 64 - np.bitwise_count(values).astype(np.int64)
