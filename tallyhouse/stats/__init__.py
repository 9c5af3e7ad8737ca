"""Statistical tests implemented as Spark aggregations.

Every test takes `by` columns and returns one row per group, so one job can test every state,
category or seller. Statistics that are undefined for the data are null and never raise an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.numbers import snap_to_zero

ALPHA = 0.05
_ZERO_TOLERANCE = 1e-12


def denoised(statistic: ColumnOrName) -> Column:
    """Snap a near-zero statistic or p-value to zero to remove floating-point noise."""
    return snap_to_zero(statistic, _ZERO_TOLERANCE)


def significance_verdict(p_value: ColumnOrName) -> Column:
    p_value = as_column(p_value)
    return F.when(p_value < ALPHA, "SIGNIFICANT").when(
        p_value >= ALPHA, "NOT SIGNIFICANT"
    )


def assumption_verdict(p_value: ColumnOrName) -> Column:
    """Return the verdict of a test whose null hypothesis is an assumption of another test."""
    p_value = as_column(p_value)
    return F.when(p_value < ALPHA, "VIOLATED").when(p_value >= ALPHA, "MET")
