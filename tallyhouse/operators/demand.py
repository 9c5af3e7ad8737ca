"""Order volume over time. One shuffle builds a small daily aggregate that later steps work on."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import flag, zero_if_null, percentage
from tallyhouse.functions.times import month_start
from tallyhouse.operators.calendar import DATE, DECEMBER
from tallyhouse.operators.categories import with_category
from tallyhouse.operators.cleaning import purchase_date, with_non_null_column
from tallyhouse.operators.combining import aggregate_into_rows
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.schemas import PURCHASED

DAILY_ORDERS = "daily_orders"

_CALENDAR_PARTS = {
    "year": F.year,
    "month": F.month,
    "day_of_month": F.dayofmonth,
    "weekday": F.weekday,
}


def get_orders_in_period(
    orders: DataFrame, period: Period | None = ANALYSIS_PERIOD
) -> DataFrame:
    """Keep raw orders with a valid purchase timestamp in the period, and add `purchase_date`."""
    if period:
        orders = orders.filter(period.contains_text(F.col(PURCHASED)))
    return with_non_null_column(orders, DATE, purchase_date(orders))


def with_customer(
    orders: DataFrame, customers: DataFrame, *columns: str, required: bool = True
) -> DataFrame:
    """Join customer columns onto orders. If `required`, drop orders where any are missing."""
    customer_attrs = customers.select("customer_id", *columns)
    if required:
        return orders.join(customer_attrs.dropna(), "customer_id")
    return orders.join(customer_attrs, "customer_id", "left")


def get_sales_in_period(
    items: DataFrame, orders: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Return the items purchased in the period, with their `purchase_date` and `category`."""
    period_items = items.join(
        get_orders_in_period(orders, period).select("order_id", DATE), "order_id"
    )
    return with_category(period_items, products)


def daily_orders(dated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count orders per purchase date. Dates with no orders are omitted."""
    return dated.groupBy(*by, DATE).agg(F.count("*").alias(DAILY_ORDERS))


def add_daily_order_counts(
    orders: DataFrame, date_spine: DataFrame, period: Period
) -> DataFrame:
    """Join daily counts of raw orders onto the period's date spine, filling gaps with 0."""
    daily_df = daily_orders(get_orders_in_period(orders, period))
    return date_spine.join(F.broadcast(daily_df), DATE, "left").fillna(
        0, subset=[DAILY_ORDERS]
    )


def with_baseline_orders(
    daily_df: DataFrame, period: Period, by: Sequence[str] = (), weeks: int = 4
) -> DataFrame:
    """Add `usual_orders`: the median for the same weekday in the `weeks` before and after a date.

    This baseline accounts for trend and weekly seasonality, and is robust to nearby peaks and
    holidays. Missing dates within the period count as zero; dates outside it are not counted.
    """
    weekday_window = Window.partitionBy(*by, F.weekday(DATE)).orderBy(F.unix_date(DATE))
    windows = weekday_window.rangeBetween(-7 * weeks, -1), weekday_window.rangeBetween(
        1, 7 * weeks
    )
    nearby_counts = F.concat(
        *(F.collect_list(DAILY_ORDERS).over(window) for window in windows)
    )
    weeks_before, weeks_after = (
        F.least(F.floor(F.abs(F.datediff(DATE, F.lit(bound))) / 7), F.lit(weeks))
        for bound in (period.start, period.end)
    )
    zero_padding = F.array_repeat(
        F.lit(0), (weeks_before + weeks_after).cast("int") - F.size(nearby_counts)
    )
    samples_df = daily_df.withColumn(
        "_around", F.sort_array(F.concat(nearby_counts, zero_padding))
    )
    median_low, median_high = (
        F.expr(f"get(_around, int((size(_around) - {n}) / 2))") for n in (1, 0)
    )
    return samples_df.withColumn("usual_orders", (median_low + median_high) / 2).drop(
        "_around"
    )


def find_peak_days(
    baseline_df: DataFrame, min_ratio: float = 1.5, min_score: float = 4
) -> DataFrame:
    """Filter `with_baseline_orders` output to days with a large, statistically significant spike.

    `score` is the excess over baseline in Poisson standard deviations, via the Anscombe transform.
    """
    actual = F.col(DAILY_ORDERS)
    baseline = F.col("usual_orders")
    scored = baseline_df.withColumn(
        "score", 2 * (F.sqrt(actual + 3 / 8) - F.sqrt(baseline + 3 / 8))
    )
    return scored.filter(
        (actual >= baseline * min_ratio) & (F.col("score") >= min_score)
    )


def orders_by_period(
    daily_df: DataFrame, periods_by_part: Mapping[str, Period | None]
) -> DataFrame:
    """Count orders by each calendar part, within that part's period or over all dates if None.

    Supported parts are "year", "month" (pooled across years), "day_of_month" and "weekday".
    """
    date_col = F.col(DATE)
    part_exprs = {
        part: _CALENDAR_PARTS[part](
            F.when(period.contains(date_col), date_col) if period else date_col
        )
        for part, period in periods_by_part.items()
    }
    return (
        daily_df.withColumns(part_exprs)
        .unpivot(DAILY_ORDERS, list(periods_by_part), "calendar_part", "part_value")
        .filter("part_value IS NOT NULL")
        .groupBy("calendar_part", "part_value")
        .agg(F.sum(DAILY_ORDERS).alias("order_count"))
    )


def month_day_matrix(daily_df: DataFrame) -> DataFrame:
    """Pivot order counts to one row per month with columns `day_1` to `day_31`, zero-filled."""
    long_df = daily_df.select(
        month_start(DATE).alias("month_start"),
        F.format_string("day_%d", F.dayofmonth(DATE)).alias("day"),
        DAILY_ORDERS,
    )
    day_cols = [f"day_{day}" for day in range(1, 32)]
    return (
        long_df.groupBy("month_start")
        .pivot("day", day_cols)
        .sum(DAILY_ORDERS)
        .fillna(0)
    )


def intra_month_profile(daily_df: DataFrame) -> DataFrame:
    """Return the column means of `month_day_matrix`. A month without a given day counts as zero."""
    monthly_df = daily_df.groupBy(month_start(DATE)).agg(
        F.sum(DAILY_ORDERS).alias("orders")
    )
    # Referencing the order counts, not just dates, lets both branches share one scan and shuffle.
    month_count = monthly_df.selectExpr("count_if(orders > 0)").scalar()
    return (
        daily_df.groupBy(F.dayofmonth(DATE).alias("day_of_month"))
        .agg(F.sum(DAILY_ORDERS).alias("order_count"))
        .withColumn("month_count", month_count)
        .withColumn("mean_orders", F.try_divide("order_count", "month_count"))
    )


def period_order_rate(
    daily_df: DataFrame, period_flags: Mapping[str, str]
) -> DataFrame:
    """Return order count, day count and daily mean per flagged period, plus the overall mean."""
    period_aggs = {
        period: [
            F.expr(f"coalesce(sum({DAILY_ORDERS} * {flag_col}), 0) AS order_count"),
            F.expr(f"count_if({flag_col} = 1) AS day_count"),
        ]
        for period, flag_col in period_flags.items()
    }
    mean_orders = zero_if_null(F.try_divide("order_count", "day_count")).alias(
        "mean_orders"
    )
    period_totals = aggregate_into_rows(
        daily_df, "period", period_aggs, F.avg(DAILY_ORDERS).alias("baseline")
    )
    return period_totals.select(
        "period", "order_count", "day_count", mean_orders, "baseline"
    )


def period_lift(
    daily_df: DataFrame, period_flags: Mapping[str, str], threshold_pct: float = 5
) -> DataFrame:
    """Extend `period_order_rate` with lift over baseline, classed as higher, lower or similar."""
    lift = F.col("difference_pct")
    lift_category = (
        F.when(lift > threshold_pct, "higher")
        .when(lift < -threshold_pct, "lower")
        .when(lift.isNotNull(), "similar")
    )
    return (
        period_order_rate(daily_df, period_flags)
        .withColumn("difference", F.col("mean_orders") - F.col("baseline"))
        .withColumn("difference_pct", percentage("difference", "baseline"))
        .withColumn("verdict", lift_category)
    )


def day_month_segments(
    daily_df: DataFrame, day: int = 24, month: int = DECEMBER
) -> DataFrame:
    """Split dates into four segments with `is_day` (day of month) and `is_month` flags."""
    return daily_df.withColumns(
        {
            "is_day": flag(F.dayofmonth(DATE) == day),
            "is_month": flag(F.month(DATE) == month),
        }
    )


def mean_day_orders_by_month(daily_df: DataFrame, day: int = 24) -> DataFrame:
    """Return the mean order count on the given day of the month, for each month of the year."""
    return (
        daily_df.filter(F.dayofmonth(DATE) == day)
        .groupBy(F.month(DATE).alias("month"), F.monthname(DATE).alias("month_name"))
        .agg(F.count("*").alias("day_count"), F.avg(DAILY_ORDERS).alias("mean_orders"))
    )
