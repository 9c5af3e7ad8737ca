"""Jobs that analyze order seasonality."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percentage
from tallyhouse.operators import calendar, demand
from tallyhouse.operators.calendar import DATE
from tallyhouse.operators.cleaning import add_purchase_date
from tallyhouse.operators.demand import DAILY_ORDERS, daily_orders, get_orders_in_period
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.tables import literal_table
from tallyhouse.stats.ranks import segment_box_stats


def _read_daily_orders(
    spark: SparkSession, source: Source, period: Period | None
) -> DataFrame:
    return daily_orders(
        get_orders_in_period(Exports(spark, source).orders_in(period), period)
    )


def calendar_flag_summary(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Count and list the dates for each calendar flag and season, to validate the calendar."""
    holidays = Exports(spark, source).holidays
    return calendar.summarize_calendar(
        calendar.build_calendar_with_candidates(holidays, period)
    )


def orders_with_calendar(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Enrich each order with all calendar features for its purchase date."""
    exports = Exports(spark, source)
    calendar_df = calendar.build_calendar_with_candidates(exports.holidays, period)
    orders = calendar.with_calendar(add_purchase_date(exports.orders), calendar_df)
    return orders.select("order_id", *calendar_df.columns)


def daily_order_summary(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Return the order count and the studies' calendar features for each date with orders."""
    calendar_df = calendar.calendar_dimension(
        Exports(spark, source).holidays, period
    ).select(
        DATE,
        "weekday",
        "month",
        "day_of_month",
        "is_holiday",
        "is_weekend",
        "is_mid_month",
        "is_last_3_days",
    )
    return calendar.business_day_flag(
        calendar.with_calendar(_read_daily_orders(spark, source, None), calendar_df)
    )


def orders_by_calendar_part(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Count all orders by year and month, and orders in `period` by day of month and weekday."""
    periods_by_part = {
        "year": None,
        "month": None,
        "day_of_month": period,
        "weekday": period,
    }
    return demand.orders_by_period(
        _read_daily_orders(spark, source, None), periods_by_part
    )


def month_day_matrix(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Pivot orders to one row per month and one column per day of the month."""
    return demand.month_day_matrix(_read_daily_orders(spark, source, period))


def intra_month_profile(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute the average order volume for each day of the month."""
    return demand.intra_month_profile(_read_daily_orders(spark, source, period))


def day_24_by_month(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute the mean order count on the 24th for each month of the year."""
    return demand.mean_day_orders_by_month(
        _read_daily_orders(spark, source, period), day=24
    )


def day_24_segment_boxes(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Compute box-plot statistics of daily orders, segmented by day-24 and December flags."""
    segment_keys = ["is_day", "is_month"]
    segments = demand.day_month_segments(_read_daily_orders(spark, source, period))
    box_stats = segment_box_stats(segments, DAILY_ORDERS, segment_keys)
    all_segments = literal_table(
        spark, product((1, 0), repeat=2), "is_day int, is_month int"
    )
    return all_segments.join(F.broadcast(box_stats), segment_keys, "left").selectExpr(
        "is_day AS is_day_24",
        "is_month AS is_december",
        "coalesce(n, 0) AS day_count",
        "mean AS mean_orders",
        "q1",
        "median AS median_orders",
        "q3",
        "whisker_low",
        "whisker_high",
        "coalesce(outlier_count, 0) AS outlier_count",
    )


def demand_peaks_by_state(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Find peak demand dates per state and label each with its calendar `occasion`, if any.

    A peak with a null `occasion` suggests a missing calendar feature or a data quality issue.
    """
    exports = Exports(spark, source)
    state_col = "customer_state"
    orders = get_orders_in_period(exports.orders_in(period), period)
    orders = demand.with_customer(orders, exports.customers, state_col)
    daily = daily_orders(orders, by=[state_col])
    peaks = demand.find_peak_days(
        demand.with_baseline_orders(daily, period, by=[state_col])
    )
    calendar_df = calendar.calendar_dimension(exports.holidays, period)
    return calendar.with_calendar(peaks, calendar_df).selectExpr(
        *peaks.columns,
        """CASE WHEN is_shopping_holiday = 1 THEN 'shopping holiday'
                WHEN is_holiday = 1 THEN 'holiday'
                WHEN day_of_month = 24 THEN 'day 24'
                WHEN is_major_event = 1 THEN 'major event' END AS occasion""",
    )


def holiday_run_up(
    spark: SparkSession,
    source: Source,
    *,
    period: Period = ANALYSIS_PERIOD,
    days: int = 7,
) -> DataFrame:
    """Compute daily order lift over the baseline for the `days` before and after each holiday."""
    exports = Exports(spark, source)
    date_spine = calendar.build_date_spine(spark, period)
    daily = demand.add_daily_order_counts(exports.orders_in(period), date_spine, period)
    return (
        exports.holidays.withColumn(
            "days_after", F.explode(F.sequence(F.lit(-days), F.lit(days)))
        )
        .withColumn(DATE, F.date_add("holiday_date", "days_after"))
        .join(F.broadcast(demand.with_baseline_orders(daily, period)), DATE)
        .groupBy("holiday_name", "days_after")
        .agg(
            F.count("*").alias("day_count"),
            F.avg(DAILY_ORDERS).alias("mean_orders"),
            F.avg("usual_orders").alias("usual_orders"),
        )
        .withColumn("lift_pct", percentage("mean_orders", "usual_orders") - 100)
    )
