"""Warehouse load jobs. Rejected rows are quarantined and row counts are logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.checks import run_checks
from tallyhouse.operators.combining import broadcast_lookup, union_all
from tallyhouse.operators.constraints import MALFORMED, PRIMARY_KEY, REASONS
from tallyhouse.operators.places import union_customers_and_sellers
from tallyhouse.period import ANALYSIS_PERIOD, Period
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.schemas import CATEGORY, PURCHASE_MONTH
from tallyhouse.sources.tables import LOAD_TIME, literal_table
from tallyhouse.sources.workspace import output_folder
from tallyhouse.warehouse import incremental
from tallyhouse.warehouse.loading import LOAD_COUNTS_SCHEMA, LoadCounts, load_tables
from tallyhouse.warehouse.staging import Staging
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.tables import TABLES, TABLES_FROM_PREPARED
from tallyhouse.warehouse.validation import (
    ROW_COUNT_CHECKS,
    VALIDATION_SUITE,
    verify_load,
)


def _rebuild_warehouse(
    staging: Staging, output_dir: str | None, strict: bool
) -> tuple[Warehouse, list[LoadCounts]]:
    """Load, verify and publish all tables, then register them for querying by name."""
    root = output_folder(staging.exports.spark, output_dir, "warehouse")
    warehouse, counts = load_tables(
        staging, list(TABLES), root, strict=strict, verify=verify_load
    )
    warehouse.register()
    return warehouse, counts


def build_warehouse(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    period: Period = ANALYSIS_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all twelve tables and both views, and reconcile each table's row counts.

    The new tables are verified and then atomically replace the old ones. With `strict`, any
    rejected row fails the load. The tables and views are registered in the session so they can be
    queried by name.
    """
    warehouse, counts = _rebuild_warehouse(
        Staging(Exports(spark, source), period), output_dir, strict
    )
    verify_load(warehouse, counts, ROW_COUNT_CHECKS)
    return literal_table(spark, counts, LOAD_COUNTS_SCHEMA)


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the warehouse from CSV exports and the datasets published by the dimension jobs.

    The folder must contain `orders_with_date`, `calendar`, `economic_indicators` and `states` along
    with the other exports. The result also counts the malformed and duplicate-key rejected rows.
    """
    staging = Staging(Exports(spark, folder), tables=TABLES_FROM_PREPARED)
    warehouse, counts = _rebuild_warehouse(staging, output_dir, strict)

    def get_rejection_flags(name: str) -> DataFrame:
        has_key = F.expr(
            " AND ".join(["true", *(f"{c} IS NOT NULL" for c in TABLES[name].key)])
        )
        return warehouse.quarantine(name).select(
            F.lit(name).alias("table_name"),
            F.array_contains(REASONS, MALFORMED).alias("malformed"),
            (F.array_contains(REASONS, PRIMARY_KEY) & has_key).alias("repeated_key"),
        )

    rejected = union_all(map(get_rejection_flags, TABLES))
    reject_counts = rejected.groupBy("table_name").agg(
        F.count_if("malformed").alias("rows_malformed"),
        F.count_if("repeated_key").alias("rows_repeated_key"),
    )
    load_counts = literal_table(spark, counts, LOAD_COUNTS_SCHEMA)
    return load_counts.join(F.broadcast(reject_counts), "table_name", "left").fillna(
        0, reject_counts.columns[1:]
    )


def refresh_and_validate_warehouse(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    period: Period = ANALYSIS_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the warehouse, then run the validation suite on the published tables.

    Failed checks are reported but do not roll back the load.
    """
    warehouse, _ = _rebuild_warehouse(
        Staging(Exports(spark, source), period), output_dir, strict
    )
    return run_checks(spark, warehouse.table, VALIDATION_SUITE)


def _reload_tables(
    spark: SparkSession, source: Source, output_dir: str | None, *table_names: str
) -> list[DataFrame]:
    """Overwrite and return the given warehouse tables, leaving the others unchanged."""
    root = output_folder(spark, output_dir, "warehouse")
    warehouse, _ = load_tables(Staging(Exports(spark, source)), table_names, root)
    return [
        warehouse.table(name).drop(LOAD_TIME, PURCHASE_MONTH) for name in table_names
    ]


def load_orders(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load orders with a known customer, a valid status and plausible timestamps."""
    return _reload_tables(spark, source, output_dir, "fact_orders")[0]


def load_order_items(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load order items with a unique key, a parseable deadline and a known product and seller."""
    return _reload_tables(spark, source, output_dir, "dim_order_items")[0]


def load_payments(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load payments with a unique combination of order ID and sequence number."""
    return _reload_tables(spark, source, output_dir, "dim_payments")[0]


def load_reviews(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load each review's first record if it has an order, valid score and parseable timestamps."""
    return _reload_tables(spark, source, output_dir, "dim_reviews")[0]


def load_geolocation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load deduplicated geolocation points, rejecting unrecognized states."""
    return _reload_tables(spark, source, output_dir, "dim_geolocation")[0]


def load_products(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load the completed category lookup and matching products, with English category names."""
    table_names = "dim_product_categories", "dim_products"
    categories, products = _reload_tables(spark, source, output_dir, *table_names)
    measure_columns = products.drop("product_id", CATEGORY).columns
    enriched = products.join(broadcast_lookup(categories), CATEGORY)
    return enriched.select("product_id", *categories.columns, *measure_columns)


def load_customers_and_sellers(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load customers and sellers, rejecting unrecognized states, and return their union."""
    return union_customers_and_sellers(
        *_reload_tables(spark, source, output_dir, "dim_customers", "dim_sellers")
    )


def append_order_delivery(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Append an export's new orders to the order history, which is partitioned by month."""
    table_path = (output_folder(spark, output_dir, "history") / "orders").path
    incremental.append_orders(Exports(spark, source).orders, table_path)
    return incremental.read_order_history(spark, table_path)


def merge_review_delivery(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Upsert an export's reviews into the reviews table, keeping the latest version of each."""
    table_path = (output_folder(spark, output_dir, "history") / "reviews").path
    incremental.merge_reviews(Exports(spark, source).reviews, table_path)
    return incremental.get_latest_reviews_table(spark, table_path).read()
