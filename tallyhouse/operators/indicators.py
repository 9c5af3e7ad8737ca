"""Resample sparse economic observations to gap-free daily series and derive features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import series
from tallyhouse.functions.numbers import zero_if_null, snap_to_zero
from tallyhouse.functions.series import DATE_COLUMN, SERIES_COLUMN
from tallyhouse.operators.calendar import build_date_spine
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.feeds import IS_OBSERVATION

# Maps each indicator dimension column to its source (series, feature).
INDICATOR_COLUMNS = {
    "usd_brl_rate": ("usd_brl_rate", "value"),
    "selic_rate": ("selic_rate", "value"),
    "selic_target": ("selic_target", "value"),
    "ipca_inflation": ("ipca_inflation", "value"),
    "usd_brl_change": ("usd_brl_rate", "daily_change"),
    "usd_brl_volatility": ("usd_brl_rate", "volatility_7d"),
    "usd_brl_30day_avg": ("usd_brl_rate", "mean_30d"),
    "usd_brl_high": ("usd_brl_rate", "is_high"),
    "usd_brl_low": ("usd_brl_rate", "is_low"),
    "selic_changed": ("selic_target", "is_changed"),
    "high_interest_period": ("selic_target", "is_above_median"),
}


def _expand_to_daily_rows(observations: DataFrame, period: Period) -> DataFrame:
    """Explode each observation into one row per day until the next observation.

    `_next_value` is the next observation's value and `_gap` is the number of days between the two.
    `_age` is the number of days since the observation, negative before the first in a series. Only
    the observations are sorted, and the result stays partitioned by series for downstream windows.
    """
    window = series.series_window()
    days_to_start, days_to_end = (
        F.datediff(F.lit(day), DATE_COLUMN) for day in (period.start, period.end)
    )
    window_exprs = {
        "_first_age": F.when(F.row_number().over(window) == 1, days_to_start).otherwise(
            0
        ),
        "_gap": F.datediff(F.lead(DATE_COLUMN).over(window), DATE_COLUMN),
        "_next_value": F.lead("value").over(window),
    }
    day_offsets = F.sequence("_first_age", F.coalesce(F.col("_gap") - 1, days_to_end))
    in_period = observations.filter(period.contains(F.col(DATE_COLUMN)))
    return in_period.withColumns(window_exprs).withColumn(
        "_age", F.explode(day_offsets)
    )


def align_daily_series(
    observations: DataFrame, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Return one row per series and date in the period, with a null `value` on unobserved dates."""
    columns = {
        DATE_COLUMN: F.date_add(DATE_COLUMN, "_age"),
        "value": F.expr("IF(_age = 0, value, NULL)"),
    }
    return (
        _expand_to_daily_rows(observations, period)
        .withColumns(columns)
        .select(*observations.columns)
    )


def seed_from_history(
    observations: DataFrame, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Move the last observation before the period to its start date, unless that date has one.

    Without this, the days before a series' first observation in the period are backward-filled.
    """
    next_date = F.lead(DATE_COLUMN).over(series.series_window())
    effective_rows = observations.withColumn("_next", next_date).filter(
        F.col("_next").isNull() | (F.col("_next") > period.start)
    )
    return effective_rows.withColumn(
        DATE_COLUMN, F.greatest(DATE_COLUMN, F.lit(period.start))
    ).drop("_next")


def asof_series(observations: DataFrame, period: Period = ANALYSIS_PERIOD) -> DataFrame:
    """Forward-fill each series with its latest value as of each date in the period."""
    columns = {
        DATE_COLUMN: F.date_add(DATE_COLUMN, "_age"),
        "value": F.expr("IF(_age < 0, NULL, value)"),
    }
    return (
        _expand_to_daily_rows(observations, period)
        .withColumns(columns)
        .select(*observations.columns)
    )


def fill_daily_gaps(
    observations: DataFrame, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Fill `value` for every series and date, recording the fill method in `fill_kind`.

    Series with a daily `frequency` vary between observations, so they are linearly interpolated.
    Other series are rates that stay constant until changed, so they are forward-filled.
    """
    should_interpolate = "_age > 0 AND frequency = 'daily' AND _gap IS NOT NULL"
    return _expand_to_daily_rows(observations, period).selectExpr(
        SERIES_COLUMN,
        f"date_add({DATE_COLUMN}, _age) AS {DATE_COLUMN}",
        f"IF({should_interpolate}, value + (_next_value - value) * _age / _gap, value) AS value",
        f"""CASE WHEN _age = 0 THEN 'observed'
                 WHEN _age < 0 THEN 'backward'
                 WHEN {should_interpolate} THEN 'interpolated'
                 ELSE 'forward' END AS fill_kind""",
    )


def add_rolling_features(daily: DataFrame) -> DataFrame:
    """Add daily change, 7-day volatility, 30-day mean and flags for a 5% band around the mean."""
    features = {
        "daily_change": series.pct_change("value"),
        "volatility_7d": series.rolling_std("value", 7),
        "mean_30d": series.rolling_mean("value", 30),
    }
    is_high, is_low = series.band_flags("value", "mean_30d")
    return (
        daily.withColumns(features)
        .withColumns({name: snap_to_zero(name, series.TOLERANCE) for name in features})
        .withColumns({"is_high": is_high, "is_low": is_low})
    )


def add_regime_flags(daily: DataFrame) -> DataFrame:
    """Flag the days when a series changed and the days when it was above its median."""
    return daily.withColumns(
        {
            "is_changed": series.change_flag("value"),
            "series_median": series.series_median("value"),
        }
    ).withColumn("is_above_median", series.above_median("value", "series_median"))


def build_indicator_dimension(
    observations: DataFrame, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Build the indicator dimension with one row per date. Missing series produce null columns."""
    features = add_regime_flags(
        add_rolling_features(fill_daily_gaps(observations, period))
    )
    pivoted = features.groupBy(DATE_COLUMN).agg(
        *(
            F.expr(
                f"max({feature}) FILTER (WHERE {SERIES_COLUMN} = '{series_name}')"
            ).alias(column)
            for column, (series_name, feature) in INDICATOR_COLUMNS.items()
        )
    )
    return build_date_spine(observations.sparkSession, period, DATE_COLUMN).join(
        F.broadcast(pivoted), DATE_COLUMN, "left"
    )


def _aggregate_continuity(
    daily_counts: DataFrame, by: Sequence[str], date_col: str, *extra_aggs: Column
) -> DataFrame:
    days_since_previous = F.datediff(
        date_col, F.lag(date_col).over(Window.partitionBy(*by).orderBy(date_col))
    )
    return (
        daily_counts.withColumn("_step", days_since_previous)
        .groupBy(*by)
        .agg(
            zero_if_null(F.sum("_rows") - F.count(date_col)).alias("repeated_dates"),
            F.count_if(F.col("_step") > 1).alias("date_gaps"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            *extra_aggs,
        )
    )


def date_continuity(
    df: DataFrame, by: Sequence[str], date_col: str = DATE_COLUMN
) -> DataFrame:
    """Return the date range, duplicate date count and gap count for each group.

    Rows are pre-aggregated by date, so the window holds only one row per day.
    """
    return _aggregate_continuity(
        df.groupBy(*by, date_col).agg(F.count(date_col).alias("_rows")), by, date_col
    )


def feed_quality(parsed_feeds: DataFrame) -> DataFrame:
    """Report status, valid and dropped element counts, date continuity and value range per feed."""
    is_valid = F.expr(IS_OBSERVATION)
    daily_counts = parsed_feeds.select(
        SERIES_COLUMN,
        "status",
        F.when(is_valid, F.col("elements")).otherwise(0).alias("_rows"),
        F.expr(
            f"IF(status != 'failed' AND {DATE_COLUMN} IS NULL, elements, 0) AS dropped"
        ),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in (DATE_COLUMN, "min_value", "max_value")
        ),
    )
    agg_exprs = [
        F.sum("_rows").alias("valid_count"),
        F.sum("dropped").alias("dropped_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    ]
    report = _aggregate_continuity(
        daily_counts, [SERIES_COLUMN, "status"], DATE_COLUMN, *agg_exprs
    )
    leading_cols = SERIES_COLUMN, "status", "valid_count", "dropped_count"
    return report.select(*leading_cols, *report.drop(*leading_cols).columns)


def fill_accuracy(observations: DataFrame) -> DataFrame:
    """Return the mean absolute error of each fill method and the `best_fill` for each series.

    Uses leave-one-out validation: each interior observation is estimated from its two neighbours.
    Ties go to forward fill, the only method without look-ahead.
    """
    estimates = {
        "forward": series.previous_non_null("value"),
        "interpolated": series.between_known("value"),
        "backward": series.next_non_null("value"),
    }
    errors = {
        method: F.avg(F.abs(F.col(method) - F.col("value"))) for method in estimates
    }
    threshold = F.least(*errors.values()) + series.TOLERANCE
    best_method = F.coalesce(
        *(F.when(error <= threshold, method) for method, error in errors.items())
    )
    return (
        observations.withColumns(estimates)
        .dropna(subset="interpolated")
        .groupBy(SERIES_COLUMN, "frequency")
        .agg(
            F.count("*").alias("tested_count"),
            *(error.alias(f"{method}_error") for method, error in errors.items()),
            best_method.alias("best_fill"),
        )
    )
