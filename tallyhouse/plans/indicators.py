"""Jobs that process any number of economic indicator series."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import correlation
from tallyhouse.functions.series import DATE_COLUMN, SERIES_COLUMN
from tallyhouse.operators import calendar, indicators
from tallyhouse.operators.demand import DAILY_ORDERS, add_daily_order_counts
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.session import repartition_by_keys
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.feeds import (
    extract_observations,
    parse_feeds,
    extract_releases,
    unusable_feeds,
)
from tallyhouse.sources.versions import replace_table
from tallyhouse.sources.workspace import materialize, output_folder

log = logging.getLogger(__name__)

DEMAND_LAGS = (0, 7, 30)


def _read_partitioned_feeds(spark: SparkSession, source: Source) -> DataFrame:
    """Read the feeds and repartition by series, so downstream steps reuse a single shuffle."""
    return repartition_by_keys(Exports(spark, source).feeds, SERIES_COLUMN)


def indicator_observations(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    period: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Return the cleaned, dated observations for each series.

    Failed or empty series are written to `skipped_series`, and their counts are logged.
    """
    parsed = parse_feeds(_read_partitioned_feeds(spark, source), period)
    parsed = materialize(parsed.drop("elements", "min_value", "max_value"))
    report_dir = output_folder(spark, output_dir, "indicators") / "skipped_series"
    skipped = replace_table(unusable_feeds(parsed), report_dir)
    for status, count in sorted(skipped.groupBy("status").count().collect()):
        log.warning(
            "Skipped %d %s series, which are listed in %s",
            count,
            status,
            report_dir.path,
        )
    return extract_observations(parsed)


def indicator_quality_report(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Report each feed's status, coverage, duplicate dates and date gaps."""
    return indicators.feed_quality(
        parse_feeds(_read_partitioned_feeds(spark, source), period)
    )


def indicator_daily_fill(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Resample each series to daily, interpolating or forward-filling based on its frequency."""
    observations = extract_observations(
        parse_feeds(_read_partitioned_feeds(spark, source), period)
    )
    return indicators.fill_daily_gaps(observations, period)


def indicator_values_in_force(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Return each series' point-in-time value for every date, with its age in days.

    Unlike the daily fill, this has no look-ahead bias, so it is safe for backtesting. Observations
    before the period are included, each series starts at its first observation, and revisions are
    not applied retroactively.
    """
    releases = extract_releases(_read_partitioned_feeds(spark, source)).filter(
        F.col(DATE_COLUMN) <= period.end
    )
    seeded = indicators.seed_from_history(releases, period)
    asof_values = indicators.asof_series(seeded, period).dropna(subset="value")
    return asof_values.select(
        SERIES_COLUMN,
        DATE_COLUMN,
        "value",
        F.datediff(DATE_COLUMN, "observed_on").alias("age_days"),
    )


def indicator_fill_accuracy(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Evaluate gap-filling methods against each series' observed values."""
    return indicators.fill_accuracy(
        extract_observations(
            parse_feeds(_read_partitioned_feeds(spark, source), period)
        )
    )


def indicator_rolling_features(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute daily change, 7-day volatility, 30-day mean and high/low flags for each series."""
    daily = indicator_daily_fill(spark, source, period=period)
    return indicators.add_rolling_features(daily.drop("fill_kind"))


def indicator_regime_flags(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Flag the days when each series changed and the days when it was above its median."""
    daily = indicator_daily_fill(spark, source, period=period)
    return indicators.add_regime_flags(daily.drop("fill_kind"))


def indicator_demand_correlation(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Correlate each series with daily order counts 0, 7 and 30 days later.

    The order counts are shifted instead of the series because that table has only one row per date
    and lag, so it is small enough to broadcast.
    """
    date_spine = calendar.build_date_spine(spark, period)
    demand = (
        add_daily_order_counts(
            Exports(spark, source).orders_in(period), date_spine, period
        )
        .withColumn("lag_days", F.explode(F.lit(list(DEMAND_LAGS))))
        .select(
            F.date_sub(calendar.DATE, "lag_days").alias(DATE_COLUMN),
            "lag_days",
            DAILY_ORDERS,
        )
    )
    pearson = correlation("value", DAILY_ORDERS)
    return (
        indicator_daily_fill(spark, source, period=period)
        .join(F.broadcast(demand), DATE_COLUMN)
        .groupBy(SERIES_COLUMN, "lag_days")
        .agg(F.count("*").alias("day_count"), pearson.alias("correlation"))
    )
