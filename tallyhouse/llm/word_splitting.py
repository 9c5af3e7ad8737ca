"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import run_start_mask, pack_bytes, unpack_bytes
from tallyhouse.llm.characters import SPACE, code_points, members

# The pre-tokenization regex of GPT-2-style vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_LETTER, _NUMBER, _WHITE = 1, 2, 3


@cache
def _build_character_class_table() -> np.ndarray:
    class_masks = [members(r"\p{L}"), members(r"\p{N}"), members(r"\s")]
    return np.select(class_masks, [_LETTER, _NUMBER, _WHITE]).astype(np.uint8)


def _word_start_mask(codepoints: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return a mask of the characters that start a match. `text_starts` includes an end sentinel."""
    char_classes = _build_character_class_table().take(codepoints)
    word_starts = np.append(run_start_mask(char_classes), True) | text_starts

    # Split off the last whitespace character before non-whitespace. A space prefixes the next word.
    is_whitespace = char_classes == _WHITE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~text_starts[1:-1]
    word_starts[:-2] |= is_last_whitespace
    word_starts[1:-1] &= ~(is_last_whitespace & (codepoints[:-1] == SPACE))

    apostrophes = np.flatnonzero(word_starts[:-1] & (codepoints == ord("'")))
    for contraction in CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            positions = positions[~text_starts[positions + offset]]
            positions = positions[codepoints[positions + offset] == ord(letter)]
        word_starts[positions + 1], word_starts[positions + len(contraction)] = (
            False,
            True,
        )
    return word_starts


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the bytes of every `SPLIT_PATTERN` match in order, and the match count per text.

    Match boundaries are derived from the classes of adjacent characters, so the search is
    vectorized over the whole batch and creates no Python object per match.
    """
    data, offsets = unpack_bytes(texts)
    character_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    text_starts = np.zeros(len(character_offsets), bool)
    text_starts[np.searchsorted(character_offsets, offsets)] = True
    word_offsets = character_offsets[
        _word_start_mask(code_points(str(data, "utf-8")), text_starts)
    ]
    return pack_bytes(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, offsets)
    )
