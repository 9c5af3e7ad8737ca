"""Warehouse views and summary metrics, computed directly from the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.categories import unknown_category_share
from tallyhouse.operators.combining import merge_single_row_frames
from tallyhouse.operators.delivery import delivery_aggregates, add_delivery_metrics
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.warehouse.staging import Staging


def _create_view(
    spark: SparkSession, source: Source, name: str, period: Period
) -> DataFrame:
    view = Staging(Exports(spark, source), period).cleaned(name)
    view.createOrReplaceTempView(name)
    return view


def order_analysis_view(
    spark: SparkSession, source: Source, *, period: Period = ANALYSIS_PERIOD
) -> DataFrame:
    """Create `vw_order_analysis`: orders joined to customer, calendar, economic and state data."""
    return _create_view(spark, source, "vw_order_analysis", period)


def regional_performance_view(spark: SparkSession, source: Source) -> DataFrame:
    """Create `vw_regional_performance`: order, customer and economic metrics by state."""
    return _create_view(spark, source, "vw_regional_performance", ANALYSIS_PERIOD)


def warehouse_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of marketplace totals, delivery metrics and the unknown-category share."""
    exports = Exports(spark, source)
    metrics = merge_single_row_frames(
        add_delivery_metrics(exports.orders).agg(*delivery_aggregates()),
        exports.customers.agg(F.count("*").alias("total_customers")),
        exports.sellers.agg(F.count("*").alias("total_sellers")),
        unknown_category_share(exports.products),
    )
    return metrics.select(
        "total_orders",
        "total_customers",
        "total_products",
        "total_sellers",
        "avg_delivery_days",
        "on_time_pct",
        "unknown_products",
        "unknown_pct",
    )
