"""Text normalization for building join keys from place names."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

# No code point at or above this one has an ASCII character in its canonical decomposition.
_END_OF_DECOMPOSABLE = 0x2300
_NEEDS_FOLDING_PATTERN = r"[A-Z]|[^\x00-\x7F]"
_NON_ASCII_PATTERN = r"[^\x00-\x7F]+"


@cache
def _build_ascii_folding_table() -> tuple[str, str]:
    """Return the source characters and their ASCII replacements for `F.translate`."""
    replacements = {}
    for character in map(chr, range(_END_OF_DECOMPOSABLE)):
        base = unicodedata.normalize("NFD", character.lower())[0]
        if base.isascii() and base != character:
            replacements[character] = base
    return "".join(replacements), "".join(replacements.values())


def fold_text(text: ColumnOrName) -> Column:
    """Lowercase text, strip accents and remove characters that have no ASCII base character.

    Composed and decomposed Unicode forms produce the same key. Whitespace is preserved.
    """
    text = as_column(text)
    folded = F.regexp_replace(
        F.translate(text, *_build_ascii_folding_table()), _NON_ASCII_PATTERN, ""
    )
    return F.when(text.rlike(_NEEDS_FOLDING_PATTERN), folded).otherwise(text)
