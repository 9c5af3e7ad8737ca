"""Vectorized character classification and word tokenization."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallyhouse.llm.arrays import get_value_lengths, lengths_to_run_ids

SPACE = ord(" ")


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def as_text(codes: np.ndarray) -> str:
    return (
        codes.astype("<u4", copy=False).tobytes().decode("utf-32-le", "surrogatepass")
    )


@cache
def members(character_class: str) -> np.ndarray:
    """Return a boolean lookup table of the code points that match a regex character class."""
    table = np.zeros(sys.maxunicode + 1, bool)
    for match in regex.finditer(f"{character_class}+", as_text(np.arange(len(table)))):
        table[match.start() : match.end()] = True
    return table


@cache
def _build_translation_table(character_class: str) -> np.ndarray:
    in_class = members(character_class)
    return np.where(in_class, np.arange(len(in_class)), SPACE).astype("<u4")


def normalize_code_points(character_class: str, text: str) -> np.ndarray:
    """Return the code points of lowercased `text`, replacing any outside the class with spaces."""
    return _build_translation_table(character_class).take(code_points(text.lower()))


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace. Return all words in order and each word's source text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = get_value_lengths(words) > 0
    return (
        words.filter(non_empty),
        lengths_to_run_ids(get_value_lengths(word_lists))[non_empty],
    )
