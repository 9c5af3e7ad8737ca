"""Structured Streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import money, sum_money
from tallyhouse.operators import calendar
from tallyhouse.operators.calendar import DATE
from tallyhouse.operators.categories import with_category
from tallyhouse.operators.cleaning import add_purchase_date, non_finite_to_null
from tallyhouse.operators.combining import filter_by_batch_keys, union_all
from tallyhouse.operators.constraints import REASONS
from tallyhouse.operators.demand import DAILY_ORDERS, daily_orders, get_orders_in_period
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.schemas import CATEGORY, PURCHASED
from tallyhouse.sources.tables import LOAD_TIME
from tallyhouse.sources.versions import upsert_by_key
from tallyhouse.sources.workspace import materialize, output_folder
from tallyhouse.streaming.running import (
    deduplicate_stream,
    large_state,
    write_stream_to_table,
)
from tallyhouse.warehouse.staging import Staging
from tallyhouse.warehouse.store import DESTINATION_COLUMN, with_destination

WINDOW_DAYS = 7


def stream_order_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming orders against the warehouse constraints and load or quarantine them.

    Valid and rejected rows are appended to one table with a `destination` column, so they commit
    atomically. Customers are filtered to each micro-batch's join keys. Returns every order with
    its destination and rejection reasons.
    """
    exports = Exports(spark, source_dir, streamed=["raw_orders"])
    customers = materialize(exports.customers.select("customer_id", "customer_state"))

    def validate_and_route(orders: DataFrame) -> DataFrame:
        tables = {
            "raw_orders": orders,
            "raw_customers": filter_by_batch_keys(customers, orders, "customer_id"),
            "state_figures": exports.states,
        }
        checked = Staging(Exports(spark, tables)).checked("fact_orders")
        return with_destination(checked).withColumn(LOAD_TIME, F.now())

    folder = output_folder(spark, output_dir, "streams") / "order_load"
    routed_orders = write_stream_to_table(
        exports.orders, folder, every, prepare=validate_and_route
    )
    metrics = "delivery_days", "delivery_vs_estimate", "on_time_delivery"
    return routed_orders.select(
        "order_id", DESTINATION_COLUMN, REASONS, PURCHASED, *metrics
    )


def stream_daily_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Maintain a running order count per purchase date. The state holds one count per date."""
    exports = Exports(spark, source_dir, streamed=["raw_orders"])
    daily_counts = (
        daily_orders(get_orders_in_period(exports.orders, period=None))
        .transform(calendar.date_parts)
        .transform(calendar.holiday_flags, exports.holidays)
        .transform(calendar.business_day_flag)
        .select(DATE, DAILY_ORDERS, "is_business_day")
    )
    folder = output_folder(spark, output_dir, "streams") / "daily_orders"
    return write_stream_to_table(daily_counts, folder, every, merge=upsert_by_key(DATE))


def stream_geolocation_dedup(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Append incoming geolocation rows to a table, dropping exact duplicates across batches.

    As in the batch load, NaN and infinite coordinates are treated as missing and set to null.
    """
    points = Exports(spark, source_dir, streamed=["raw_geolocation"]).geolocation
    folder = output_folder(spark, output_dir, "streams") / "geolocation"
    with large_state(spark):
        return write_stream_to_table(
            deduplicate_stream(non_finite_to_null(points)), folder, every
        )


def _merge_matches(matches: DataFrame) -> DataFrame:
    status_expr = """CASE WHEN every(match_status = 'orphan_payment') THEN 'orphan_payment'
                     WHEN every(match_status = 'unpaid') THEN 'unpaid'
                     ELSE 'matched' END"""
    return matches.groupBy("order_id").agg(
        F.expr(status_expr).alias("match_status"),
        F.max(DATE).alias(DATE),
        F.sum("payment_count").alias("payment_count"),
        sum_money("amount_paid").alias("amount_paid"),
    )


def _match_arrivals(arrivals: DataFrame) -> DataFrame:
    unmatched = arrivals.withColumns(
        {
            "match_status": F.expr("IF(is_order, 'unpaid', 'orphan_payment')"),
            "payment_count": F.expr("IF(is_order, 0, 1)"),
            "amount_paid": money("payment_value"),
        }
    )
    return _merge_matches(unmatched)


def stream_order_payment_match(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Track whether the order, its payments or both have arrived for each order id.

    Orders are unioned with deduplicated payments and aggregated by order id. A stream-stream
    join could only emit an unmatched row after the watermark had passed.
    """
    exports = Exports(spark, source_dir, streamed=["raw_orders", "raw_payments"])
    orders = add_purchase_date(exports.orders).selectExpr(
        "order_id", DATE, "true AS is_order"
    )
    events = union_all([orders, deduplicate_stream(exports.payments)])
    folder = output_folder(spark, output_dir, "streams") / "payment_match"
    with large_state(spark):
        return write_stream_to_table(
            events, folder, every, prepare=_match_arrivals, merge=_merge_matches
        )


def _merge_windows(shares: DataFrame) -> DataFrame:
    return shares.groupBy("window_start", "category").agg(
        F.sum("item_count").alias("item_count"), sum_money("revenue").alias("revenue")
    )


def stream_category_revenue(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    period: Period = ANALYSIS_PERIOD,
    every: str | None = None,
) -> DataFrame:
    """Maintain revenue per category over seven-day sliding windows of purchase dates.

    Windows use dates rather than timestamps, so time zones cannot shift them. Each micro-batch is
    pre-aggregated by date, then exploded into seven windows. The order date and product category
    lookups are materialized once at startup and filtered to each micro-batch's join keys.
    """
    exports = Exports(spark, source_dir, streamed=["raw_order_items"])
    order_dates = materialize(
        get_orders_in_period(exports.orders, period).select("order_id", DATE)
    )
    products = materialize(exports.products.select("product_id", CATEGORY))

    def aggregate_by_window(items: DataFrame) -> DataFrame:
        first_window_start = F.date_sub(DATE, WINDOW_DAYS - 1)
        dated_items = items.join(
            filter_by_batch_keys(order_dates, items, "order_id"), "order_id"
        )
        return (
            with_category(
                dated_items, filter_by_batch_keys(products, items, "product_id")
            )
            .groupBy(DATE, "category")
            .agg(F.count("*").alias("item_count"), sum_money("price").alias("revenue"))
            .select(
                F.explode(F.sequence(first_window_start, DATE)).alias("window_start"),
                "*",
            )
            .transform(_merge_windows)
        )

    folder = output_folder(spark, output_dir, "streams") / "category_revenue"
    return write_stream_to_table(
        exports.items, folder, every, prepare=aggregate_by_window, merge=_merge_windows
    )
