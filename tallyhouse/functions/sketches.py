"""Compact, mergeable sketches for approximate aggregation of large columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers take about 16 kB and have a standard error of 0.8%.
_HLL_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, _HLL_PRECISION)
