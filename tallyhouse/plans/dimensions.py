"""Jobs that build dimension tables and orders with purchase dates, and publish them as CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.calendar import calendar_dimension
from tallyhouse.operators.cleaning import add_purchase_date
from tallyhouse.operators.indicators import date_continuity, build_indicator_dimension
from tallyhouse.operators.profiling import missing_values
from tallyhouse.operators.states import enrich_states
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.session import run_concurrently
from tallyhouse.sources import feeds
from tallyhouse.sources.csv_files import replace_csv
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.workspace import output_folder

log = logging.getLogger(__name__)


def _publish(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the dataset at `<output_dir>/<name>` and return the data read back from it."""
    return replace_csv(df, output_folder(df.sparkSession, output_dir, name) / name)


def _log_missing_values(df: DataFrame, name: str) -> None:
    for column, missing_count, missing_pct in missing_values(df).collect():
        log.warning(
            "%s.%s lacks %d values (%.1f%%)", name, column, missing_count, missing_pct
        )


def _check_daily_continuity(df: DataFrame, name: str) -> None:
    continuity = date_continuity(df, by=[]).first()
    if continuity.repeated_dates or continuity.date_gaps:
        raise RuntimeError(
            f"The written table {name} does not have one row per date: {continuity}"
        )


def export_orders_with_date(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the raw orders with the purchase date added as the join key to the calendar."""
    orders = add_purchase_date(Exports(spark, source).orders)
    return _publish(orders, output_dir, "orders_with_date")


def build_calendar(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    period: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Publish the calendar dimension with holidays, seasons, events, shopping days and paydays."""
    calendar = calendar_dimension(Exports(spark, source).holidays, period)
    return _publish(calendar, output_dir, "calendar")


def build_states(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the states with density, economic tier and metro flag, and log missing values."""
    states = _publish(
        enrich_states(Exports(spark, source).states), output_dir, "states"
    )
    _log_missing_values(states, "states")
    return states


def build_economic_indicators(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    period: Period = ANALYSIS_PERIOD,
) -> DataFrame:
    """Publish the daily exchange rate, interest rates and inflation, with derived features.

    A failed feed produces null columns and logs a warning. The output is checked for
    missing values, duplicate dates and date gaps.
    """
    name = "economic_indicators"
    parsed = feeds.parse_feeds(
        feeds.filter_warehouse_feeds(Exports(spark, source).feeds), period
    )
    indicators, skipped_feeds = run_concurrently(
        spark,
        lambda: _publish(
            build_indicator_dimension(feeds.extract_observations(parsed), period),
            output_dir,
            name,
        ),
        lambda: feeds.unusable_feeds(parsed).collect(),
    )
    for series, status in sorted(skipped_feeds):
        log.warning("Skipping the series %s, which is %s", series, status)
    run_concurrently(
        spark,
        lambda: _log_missing_values(indicators, name),
        lambda: _check_daily_continuity(indicators, name),
    )
    return indicators
