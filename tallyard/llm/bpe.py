"""Byte-level BPE encoding, based on a pair occurrence index, and decoding.

Each task concatenates the distinct pre-tokenized pieces of its texts into a linked list of symbols
and indexes every position by the merge rank of the pair that starts there. It then processes those
ranks in ascending order, merging all occurrences of each at once and indexing the new pairs. Each
merge rule is therefore applied once for millions of words, and no shuffle is needed.
"""

import heapq
import json
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from tallyard.llm.batches import BLOCK_SIZE, Columns, with_computed_columns
from tallyard.llm.pretokenize import piece_offsets
from tallyard.llm.texts import binary_array, utf8_bytes

# Bytes of a partition covered by one pair index; this bounds memory use per task.
INDEX_BYTES = 12 * 1024 * 1024

_NONE = -1


class Vocabulary(NamedTuple):
    """Token bytes by id, merge rules as (left, right, merged) ids by rank, and added tokens."""

    tokens: list[bytes]
    merges: np.ndarray
    added: dict[bytes, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE file in Hugging Face `tokenizers` format from the driver's local disk.

    Truncation and padding settings are ignored. Any other setting that would change the token ids
    raises `ValueError`.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

    # The file stores printable bytes as themselves and maps the rest to code points from 256 up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 256)
    )
    ids = model["vocab"]
    tokens = {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in ids.items()
    }
    added_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    tokens |= {token_id: content for content, token_id in added_tokens.items()}
    pairs = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    tokens_by_id = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
    return Vocabulary(
        tokens_by_id, np.array(merges, np.int64).reshape(-1, 3), added_tokens
    )


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text into a `token_ids` column. Added tokens are matched anywhere in the text.

    Null or empty text gives an empty list, and texts are never truncated. Rows are processed
    independently, so null ids and duplicate rows pass through; empty input gives empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode(texts: pa.Array) -> Columns:
        return {"token_ids": encode_block(texts, Vocabulary(*broadcast_vocab.value))}

    return with_computed_columns(
        docs, "token_ids array<int>", encode, block_size=INDEX_BYTES
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids`, including added tokens, into a `decoded` text column.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 bytes
    become replacement characters.
    """
    broadcast_table = df.sparkSession.sparkContext.broadcast(
        _build_decode_table(vocabulary)
    )

    def decode(id_lists: pa.Array) -> Columns:
        return {"decoded": _decode_block(id_lists, broadcast_table.value)}

    return with_computed_columns(df, "decoded string", decode, of=F.col("token_ids"))


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `packed_ids` (little-endian 32-bit token ids) and `decoded` (the text they decode to).

    Combines `encode_texts` and `decode_tokens` in a single Python worker instead of two.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (tuple(vocabulary), _build_decode_table(vocabulary))
    )

    def round_trip(texts: pa.Array) -> Columns:
        vocab_fields, decode_table = broadcast_tables.value
        id_lists = encode_block(texts, Vocabulary(*vocab_fields))
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        return {
            "packed_ids": binary_array(ids, ids.itemsize * id_lists.offsets.to_numpy()),
            "decoded": _decode_block(id_lists, decode_table),
        }

    schema_ddl = "packed_ids binary, decoded string"
    return with_computed_columns(docs, schema_ddl, round_trip, block_size=INDEX_BYTES)


def _build_decode_table(vocabulary: Vocabulary) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing empty entry for unknown ids."""
    return pa.array([*vocabulary.tokens, b""])


def _decode_block(id_lists: pa.Array, decode_table: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    unknown_id = len(decode_table) - 1
    texts = []
    for block in slice_by_size(lengths, BLOCK_SIZE):
        ids = id_lists[block].flatten().fill_null(_NONE).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        data, offsets = utf8_bytes(decode_table.take(lookup_ids))
        byte_strings = binary_array(
            data, offsets[lengths_to_offsets(lengths[block])]
        ).to_pylist()
        texts.append(pa.array([text.decode(errors="replace") for text in byte_strings]))
    return pa.concat_arrays(texts)


def encode_block(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each text in a non-empty array."""
    data, text_offsets = utf8_bytes(texts)
    part_offsets, is_added = _split_at_added_tokens(
        data, text_offsets, vocabulary.added
    )
    parts = binary_array(data, part_offsets).view(pa.large_string())

    # Dictionary-encode pieces within cache-sized blocks first, then deduplicate across blocks.
    blocks = []
    for block in slice_by_size(np.diff(part_offsets), 4 * BLOCK_SIZE):
        bounds = part_offsets[block.start : block.stop + 1] - part_offsets[block.start]
        offsets = _drop_cuts_in_added_tokens(
            piece_offsets(parts[block]), bounds, is_added[block]
        )
        pieces = binary_array(
            data[part_offsets[block.start] :], offsets
        ).dictionary_encode()
        blocks.append((pieces, np.searchsorted(offsets, bounds)))
    if not blocks:
        return pa.array([[]] * len(texts), pa.list_(pa.int32()))
    distinct = pa.concat_arrays(
        [pieces.dictionary for pieces, _ in blocks]
    ).dictionary_encode()
    encoded = _encode_pieces(distinct.dictionary, vocabulary).take(distinct.indices)

    ids, counts = [], []
    for pieces, bounds in blocks:
        id_lists = encoded.take(pieces.indices)
        encoded = encoded[len(pieces.dictionary) :]
        ids.append(id_lists.flatten())
        counts.append(np.diff(id_lists.offsets.to_numpy()[bounds]))
    id_offsets = lengths_to_offsets(np.concatenate(counts))[
        np.searchsorted(part_offsets, text_offsets)
    ]
    return pa.ListArray.from_arrays(
        pa.array(id_offsets, pa.int32()), pa.concat_arrays(ids)
    )


def _split_at_added_tokens(
    data: np.ndarray, offsets: np.ndarray, added_tokens: dict[bytes, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts at added tokens; return the non-empty parts' offsets and an added-token mask."""
    spans = []
    if added_tokens:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
        )
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            spans += [match.span() for match in pattern.finditer(data.data, start, end)]
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    part_offsets = np.unique(np.concatenate([offsets, starts, ends]))
    return part_offsets, np.isin(part_offsets[:-1], starts)


def _drop_cuts_in_added_tokens(
    cuts: np.ndarray, bounds: np.ndarray, is_added: np.ndarray
) -> np.ndarray:
    """Remove split points inside added tokens so that each stays a single piece."""
    first = np.searchsorted(cuts, bounds[:-1][is_added]) + 1
    return np.delete(
        cuts, concat_ranges(first, np.searchsorted(cuts, bounds[1:][is_added]) - first)
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, offsets = utf8_bytes(pieces)
    byte_ids = np.zeros(256, np.int32)
    for token_id, token in enumerate(vocabulary.tokens):
        if len(token) == 1:
            byte_ids[token[0]] = token_id
    symbols = byte_ids[data]
    for content, token_id in vocabulary.added.items():
        if (piece_idx := pieces.index(content).as_py()) != _NONE:
            symbols[offsets[piece_idx] : offsets[piece_idx + 1]] = [token_id] + [
                _NONE
            ] * (len(content) - 1)
    _PairIndex(symbols, offsets, vocabulary.merges).merge_all()
    is_token = symbols != _NONE
    bounds = pa.array(lengths_to_offsets(segment_sums(is_token, offsets)), pa.int32())
    return pa.ListArray.from_arrays(bounds, symbols[is_token])


class _PairIndex:
    """Index of mergeable pair positions by rank. A merge sets the pair's right symbol to `_NONE`.

    Entries invalidated by a merge are deleted lazily, when their rank is processed.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: np.ndarray):
        self.symbols, self.merges = symbols, merges
        self.following = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self.preceding = self.following - 2
        self.following[offsets[1:] - 1] = self.preceding[offsets[:-1]] = _NONE
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = np.append(pairs[self.ranks], np.iinfo(np.int64).max)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, len(symbols), BLOCK_SIZE):
            has_next = self.following[start : start + BLOCK_SIZE] != _NONE
            self._file((start + np.flatnonzero(has_next)).astype(np.int32))

    def merge_all(self) -> None:
        """Apply pending merges, lowest rank first, until none remain."""
        while self.active:
            rank = heapq.heappop(self.active)
            self._merge(
                np.concatenate(self.positions.pop(rank)), *self.merges[rank].tolist()
            )

    def _merge(self, pos: np.ndarray, left: int, right: int, merged: int) -> None:
        next_pos = self.following[pos]
        pos = pos[
            (self.symbols[pos] == left)
            & (next_pos != _NONE)
            & (self.symbols[next_pos] == right)
        ]
        if not len(pos):
            return
        if left == right:
            # Pairs overlap in a run of identical symbols, so merge only every other one.
            pos = np.sort(pos)
            run_bounds = np.flatnonzero(
                np.r_[True, self.following[pos[:-1]] != pos[1:], True]
            )
            pos = pos[concat_ranges(0, np.diff(run_bounds)) % 2 == 0]
        next_pos = self.following[pos]
        self.symbols[pos], self.symbols[next_pos] = merged, _NONE
        self.following[pos] = self.following[next_pos]
        prev_pos = self.preceding[pos]
        pos_with_next = pos[self.following[pos] != _NONE]
        self.preceding[self.following[pos_with_next]] = pos_with_next
        prev_pos = prev_pos[(prev_pos != _NONE) & (self.symbols[prev_pos] != _NONE)]
        self._file(np.concatenate([prev_pos, pos_with_next]))

    def _file(self, pos: np.ndarray) -> None:
        """Index the pairs that start at the given positions by merge rank."""
        pairs = (
            self.symbols[pos].astype(np.int64) << 32 | self.symbols[self.following[pos]]
        )
        pair_idx = self.pairs.searchsorted(pairs)
        is_mergeable = self.pairs[pair_idx] == pairs
        entries = np.sort(self.ranks[pair_idx[is_mergeable]] << 32 | pos[is_mergeable])
        ranks = entries >> 32
        pos = entries.astype(np.int32)
        bounds = run_offsets(ranks).tolist()
        for rank, start, end in zip(ranks[bounds[:-1]].tolist(), bounds, bounds[1:]):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(pos[start:end])
