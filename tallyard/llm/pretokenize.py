"""Pre-tokenization: split texts into the pieces within which byte-level BPE applies merges.

This is a vectorized equivalent of the following regex, applied to a whole batch of texts:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

import numpy as np
import pyarrow as pa
from tokenizers import pre_tokenizers

from tallyard.llm.texts import CharacterTable, code_points, utf8_bytes

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# Suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _SPACE


_CHARACTER_CLASSES = CharacterTable(_classify_character)


def piece_offsets(texts: pa.Array) -> np.ndarray:
    """Return the byte offsets of all pieces in the concatenated texts."""
    characters, offsets = code_points(texts)
    char_classes = _CHARACTER_CLASSES(characters)
    is_text_start = np.zeros(len(characters) + 1, bool)
    is_text_start[offsets] = True
    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run; if it is a space, attach it to the next piece.
    is_last_whitespace = (
        (char_classes == _SPACE) & is_piece_start[1:] & ~is_text_start[1:]
    )
    is_piece_start[:-1] |= is_last_whitespace
    is_piece_start[1:] &= ~(is_last_whitespace & (characters == ord(" ")))

    apostrophes = np.flatnonzero((characters == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + distance]]
            matches = matches[characters[matches + distance] == ord(letter)]
        is_piece_start[matches + 1] = False
        is_piece_start[matches + 1 + len(suffix)] = True

    data = utf8_bytes(texts)[0]
    byte_start_mask = np.zeros(len(data) + 1, bool)
    byte_start_mask[np.append(data & 0xC0 != 0x80, True)] = is_piece_start
    return np.flatnonzero(byte_start_mask)
