"""Views of an Arrow array of texts as NumPy arrays of bytes, characters and words."""

import sys
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64

_UNCACHED = 0xFFFF


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and the text offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `utf8_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated code points, and the text offsets."""
    joined = str(utf8_bytes(texts)[0], "utf-8")
    characters = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return characters, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


class CharacterTable:
    """A lookup table from characters to 16-bit values, each computed and cached on first use."""

    def __init__(self, value_of: Callable[[str], int]):
        self.value_of = value_of
        self.values = np.empty(0, np.uint16)

    def __call__(self, characters: np.ndarray) -> np.ndarray:
        if not len(self.values):
            self.values = np.full(sys.maxunicode + 1, _UNCACHED, np.uint16)
        cached = self.values.take(characters)
        cache_misses = np.unique(characters[cached == _UNCACHED])
        if not len(cache_misses):
            return cached
        self.values[cache_misses] = [self.value_of(chr(code)) for code in cache_misses]
        return self.values.take(characters)


class Words(NamedTuple):
    """The tokenized words of a batch of concatenated texts.

    Each word has a hash and start and end indices into `letters`, the texts' lowercased characters.
    Text boundaries are given by `offsets` as word indices and by `origins` as character indices.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    letters: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray


def _encode_word_character(character: str) -> int:
    """Return the lowercase code point, or 0 for a non-word character.

    Code points over 16 bits are mapped into the unused surrogate range and may collide.
    """
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    code = ord(character.lower()[0])
    return code if code < _UNCACHED else 0xD800 + code % 0x800


_WORD_CHARACTERS = CharacterTable(_encode_word_character)

_CHARACTERS_PER_PART = 4
_LAST_PART_MASKS = np.array([(1 << 16 * n) - 1 for n in (1, 2, 3, 4)], np.uint64)


def tokenize_lower_case(texts: pa.Array) -> Words:
    """Split texts into lowercase words, defined as runs of Unicode letters, marks and digits."""
    characters, text_offsets = code_points(texts)
    letters = _WORD_CHARACTERS(characters)
    is_word_char = letters > 0
    continues_word = np.zeros(len(is_word_char) + 1, bool)
    continues_word[1:-1] = is_word_char[1:] & is_word_char[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1

    # Split words into four-character parts, hash each part with its position, and sum per word.
    n_parts = (ends - starts + _CHARACTERS_PER_PART - 1) // _CHARACTERS_PER_PART
    part_offsets = lengths_to_offsets(n_parts)
    part_positions = concat_ranges(0, n_parts)
    padded = np.append(letters, np.zeros(_CHARACTERS_PER_PART, np.uint16)).astype(
        "<u2", copy=False
    )
    sliding_parts = np.ndarray(len(letters), "<u8", padded, strides=(2,))
    parts = sliding_parts[
        np.repeat(starts, n_parts) + _CHARACTERS_PER_PART * part_positions
    ]
    parts[part_offsets[1:] - 1] &= _LAST_PART_MASKS[
        (ends - starts - 1) % _CHARACTERS_PER_PART
    ]
    parts = mix64(parts + part_positions.view(np.uint64) * GOLDEN_GAMMA)

    hashes = np.diff(np.cumsum(parts)[part_offsets[1:] - 1], prepend=np.uint64(0))
    return Words(
        hashes,
        starts,
        ends,
        letters,
        np.searchsorted(starts, text_offsets),
        text_offsets,
    )


def as_arrow(values: np.ndarray | pa.Array | list) -> pa.Array:
    """Convert the values to an Arrow array if needed."""
    return values if isinstance(values, pa.Array) else pa.array(values)


def list_of_structs(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a list of structs for each text from list offsets and struct field arrays."""
    records = pa.StructArray.from_arrays(
        [as_arrow(v) for v in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), records)
