"""Helpers for half-open `[start, end)` spans of bytes or words within a text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    get_value_lengths,
    lengths_to_run_ids,
    pack_lists,
    pack_structs,
    run_starts_and_lengths,
)

SPANS_TYPE = "array<struct<start int, end int>>"


def unpack_spans(spans: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of spans into arrays of list index, start and end."""
    return lengths_to_run_ids(get_value_lengths(spans)), *(
        field.to_numpy() for field in spans.flatten().flatten()
    )


def merge_spans(
    text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_texts: int
) -> pa.Array:
    """Merge overlapping or adjacent spans, returning one list for each of `num_texts` texts."""
    order = np.argsort(text_idx << 32 | starts)
    text_idx, starts = text_idx[order], starts[order]
    max_ends = np.maximum.accumulate(text_idx << 32 | ends[order])
    run_starts, counts = run_starts_and_lengths(
        (text_idx << 32 | starts) > np.append(-1, max_ends)[:-1]
    )
    merged = pack_structs(
        start=starts[run_starts], end=max_ends[run_starts + counts - 1] & 0xFFFFFFFF
    )
    return pack_lists(merged, np.bincount(text_idx[run_starts], minlength=num_texts))


def covered_length(spans: Column) -> Column:
    """Return the length of the union of the spans, which must be sorted by start and may overlap."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        added_length = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["length"] + added_length).alias("length"), max_end.alias("reach")
        )

    initial_value = F.expr("struct(0L AS length, 0 AS reach)")
    return F.aggregate(spans, initial_value, add_span, lambda acc: acc["length"])
