"""Window expressions over daily time series in long format: one row per `series_name` and `date`.

All expressions share the same partitioning and ordering, so together they need only one sort. Each
series has one row per day, which bounds the window size regardless of the number of series. Spark
evaluates a window expression once per reference, so assign it to a column before reusing it.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import flag, snap_to_zero

SERIES_COLUMN = "series_name"
DATE_COLUMN = "date"

# Interpolation introduces floating-point error. Differences up to this size are treated as zero.
TOLERANCE = 1e-9


def series_window() -> WindowSpec:
    return Window.partitionBy(SERIES_COLUMN).orderBy(DATE_COLUMN)


def full_series_window() -> WindowSpec:
    return series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def previous_non_null(value: str) -> Column:
    """Return the last non-null value before the current row's date."""
    return F.expr(f"lag({value}) IGNORE NULLS").over(series_window())


def next_non_null(value: str) -> Column:
    """Return the first non-null value after the current row's date."""
    return F.expr(f"lead({value}) IGNORE NULLS").over(series_window())


def between_known(value: str) -> Column:
    """Linearly interpolate at the row's date between the previous and next non-null values."""
    non_null_date = f"IF({value} IS NULL, NULL, {DATE_COLUMN})"
    start = previous_non_null(non_null_date)
    end = next_non_null(non_null_date)
    prev_value = previous_non_null(value)
    next_value = next_non_null(value)
    return prev_value + (next_value - prev_value) * F.datediff(
        DATE_COLUMN, start
    ) / F.datediff(end, start)


def forward_fill(value: str) -> Column:
    """Fill nulls with the previous non-null value. Leading nulls are preserved."""
    return F.coalesce(value, previous_non_null(value))


def backward_fill(value: str) -> Column:
    """Fill nulls with the next non-null value. Trailing nulls are preserved."""
    return F.coalesce(value, next_non_null(value))


def interpolate_linear(value: str) -> Column:
    """Linearly interpolate interior gaps of any length by date and forward-fill trailing nulls."""
    return F.coalesce(value, between_known(value), previous_non_null(value))


def pct_change(value: str) -> Column:
    """Return the fractional day-over-day change, or null on the first day and after a zero."""
    prev_value = snap_to_zero(F.lag(value).over(series_window()), TOLERANCE)
    return F.try_divide(value, prev_value) - 1


def _rolling_aggregate(
    agg_func: Callable[[Column], Column], value: str, days: int
) -> Column:
    # Nulls become NaN and propagate to the result, which is cheaper than counting values per window.
    value_or_nan = F.coalesce(value, F.lit(math.nan))
    result = agg_func(value_or_nan).over(series_window().rowsBetween(1 - days, 0))
    return F.when(
        F.row_number().over(series_window()) >= days, F.nanvl(result, F.lit(None))
    )


def rolling_std(value: str, days: int = 7) -> Column:
    """Return the sample standard deviation of the last `days` values, or null if any is missing."""
    return _rolling_aggregate(F.stddev_samp, value, days)


def rolling_mean(value: str, days: int = 30) -> Column:
    """Return the mean of the last `days` values, or null if any is missing."""
    return _rolling_aggregate(F.sum, value, days) / days


def band_flags(value: str, mean: str, band: float = 0.05) -> tuple[Column, Column]:
    """Flag values above and below a relative band around the mean. Both are 0 for a null mean."""
    value_col, mean_col = F.col(value), F.col(mean)
    above_band = flag(value_col - mean_col * (1 + band) > TOLERANCE)
    below_band = flag(mean_col * (1 - band) - value_col > TOLERANCE)
    return above_band, below_band


def change_flag(value: str) -> Column:
    """Return 0 if the value equals the previous day's, else 1. The first day counts as a change."""
    return F.when(F.col(value) == F.lag(value).over(series_window()), 0).otherwise(1)


def series_median(value: str) -> Column:
    """Return the exact median of the whole series."""
    return F.percentile(value, 0.5).over(full_series_window())


def above_median(value: str, median: str | None = None) -> Column:
    """Flag values strictly above the series median. `median` can name a precomputed column."""
    return flag(
        F.col(value) - (F.col(median) if median else series_median(value)) > TOLERANCE
    )
