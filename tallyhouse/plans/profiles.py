"""Data profiling jobs for the source exports."""

from __future__ import annotations

import logging
import re
from collections import Counter
from collections.abc import Callable, Iterable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import as_decimal, finite_or_null
from tallyhouse.functions.times import parse_time
from tallyhouse.operators import profiling, ranking
from tallyhouse.operators.categories import fill_unknown_category
from tallyhouse.operators.cleaning import (
    add_purchase_date,
    parse_timestamps,
    with_non_null_column,
)
from tallyhouse.operators.combining import union_all
from tallyhouse.session import map_concurrently, is_unreadable_input
from tallyhouse.sources.csv_files import CsvDataset, InvalidCsvError, infer_types
from tallyhouse.sources.exports import Exports, Source
from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import (
    CATEGORY,
    EXPORT_SCHEMAS,
    ITEM_TIMES,
    ORDER_TIMES,
    PURCHASED,
    RAW_EXPORTS,
    REVIEW_TIMES,
)
from tallyhouse.sources.tables import literal_table

log = logging.getLogger(__name__)

Finding = TypeVar("Finding")

_CSV_SUFFIX_PATTERN = re.compile(
    r"\.csv(\.(gz|bz2|deflate|lz4|snappy|zst))?$", re.IGNORECASE
)

_INVENTORY_SCHEMA = """
    dataset string, row_count bigint, column_count int, column_names array<string>,
    size_bytes bigint"""


def _with_table_name(report: DataFrame, name: str) -> DataFrame:
    return report.select(F.lit(name).alias("table_name"), "*")


def _profile_exports(
    exports: Exports,
    table_names: Iterable[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def profile_table(name: str) -> DataFrame:
        return _with_table_name(profile_fn(exports[name]), name)

    return union_all(map_concurrently(exports.spark, profile_table, table_names))


def _profile_datasets(
    spark: SparkSession, landing_dir: str, profile_fn: Callable[[CsvDataset], Finding]
) -> dict[str, Finding | None]:
    """Profile each entry in a folder. Non-CSV or unreadable entries are logged and map to None."""

    def try_profile(entry: Location) -> Finding | None:
        try:
            if (
                "." in entry.name
                and not _CSV_SUFFIX_PATTERN.search(entry.name)
                and not entry.is_folder()
            ):
                raise InvalidCsvError("The file's name says that it is not CSV")
            return profile_fn(CsvDataset(spark, entry.path))
        except Exception as error:
            if not isinstance(error, InvalidCsvError) and not is_unreadable_input(
                error
            ):
                raise
            log.error("Cannot read the dataset %s: %s", entry.path, error)
            return None

    entries = Location(spark, landing_dir).children()
    stems = [_CSV_SUFFIX_PATTERN.sub("", entry.name) for entry in entries]
    stem_counts = Counter(stems)
    names = [
        stem if stem_counts[stem] == 1 else entry.name
        for stem, entry in zip(stems, entries)
    ]
    return dict(zip(names, map_concurrently(spark, try_profile, entries), strict=True))


def dataset_inventory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the row count, columns and size of each CSV dataset in a folder, with a total row.

    A dataset is a file or a folder of files. Its name omits the extension unless that would cause a
    collision. Non-CSV or unreadable entries are logged and listed with null statistics.
    """

    def get_stats(dataset: CsvDataset) -> tuple:
        return (
            dataset.count(),
            len(dataset.columns),
            dataset.columns,
            dataset.size_bytes,
        )

    results = _profile_datasets(spark, landing_dir, get_stats)
    rows = [(name, *(stats or [None] * 4)) for name, stats in results.items()]
    inventory = literal_table(spark, rows, _INVENTORY_SCHEMA)
    total = inventory.selectExpr(
        "'TOTAL' AS dataset",
        "coalesce(sum(row_count), 0) AS row_count",
        "int(coalesce(sum(column_count), 0)) AS column_count",
        "coalesce(sum(size_bytes), 0) AS size_bytes",
    )
    return union_all([inventory, total])


def dataset_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile the columns of each CSV dataset in a folder and infer their types.

    All rows are scanned, and values are compared as raw strings. Non-CSV or unreadable entries are
    logged and skipped.
    """

    def build_profile(dataset: CsvDataset) -> DataFrame:
        raw_df = dataset.as_text()
        stats = profiling.profile_columns(raw_df, inferred_type=infer_types).drop(
            "data_type"
        )
        position = F.array_position(F.lit(dataset.columns), F.col("column_name")).cast(
            "int"
        )
        # Collect eagerly so an unparseable dataset can be skipped. This is only one row per column.
        materialized = literal_table(spark, stats.collect(), stats.schema)
        return materialized.select(
            "column_name", position.alias("position"), *stats.columns[1:]
        )

    results = _profile_datasets(spark, landing_dir, build_profile)
    profiles = [
        _with_table_name(report, name)
        for name, report in results.items()
        if report is not None
    ]
    if not profiles:
        raise FileNotFoundError(f"There is no readable CSV dataset in {landing_dir}")
    return union_all(profiles).withColumnRenamed("table_name", "dataset")


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every raw column: type, missing values, sample values and uniqueness for IDs."""
    return _profile_exports(
        Exports(spark, source), RAW_EXPORTS, profiling.profile_columns
    )


def missing_value_report(spark: SparkSession, source: Source) -> DataFrame:
    """List columns with missing values in all exports, lookups and feeds, scanning each once."""
    return _profile_exports(
        Exports(spark, source), EXPORT_SCHEMAS, profiling.missing_values
    )


def unreadable_time_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Group unparseable timestamps by pattern to distinguish other formats from invalid data."""
    exports = Exports(spark, source)
    timestamp_columns = {
        "raw_orders": ORDER_TIMES,
        "raw_order_items": ITEM_TIMES,
        "raw_reviews": REVIEW_TIMES,
    }
    return union_all(
        _with_table_name(
            profiling.profile_unparseable_timestamps(exports[name], columns), name
        )
        for name, columns in timestamp_columns.items()
    )


def approx_id_uniqueness(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the uniqueness of each ID column without shuffling the ID values."""
    tables_with_ids = [name for name in RAW_EXPORTS if name != "raw_geolocation"]
    return _profile_exports(
        Exports(spark, source), tables_with_ids, profiling.approx_id_uniqueness
    )


def describe_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each raw numeric measure: counts, mean, dispersion and exact quartiles."""
    exports = Exports(spark, source)
    table_names = "raw_order_items", "raw_payments", "raw_products", "raw_geolocation"
    return profiling.describe_measures({name: exports[name] for name in table_names})


def top_values(spark: SparkSession, source: Source, *, k: int = 10) -> DataFrame:
    """List the most frequent product categories and customer and seller states and ZIP prefixes."""
    exports = Exports(spark, source)
    tables_by_column = {
        "customer_state": exports.customers,
        "seller_state": exports.sellers,
        "customer_zip_code_prefix": exports.customers,
        "seller_zip_code_prefix": exports.sellers,
        CATEGORY: fill_unknown_category(exports.products),
    }
    return union_all(
        ranking.top_values(df, column, k).selectExpr(
            f"'{column}' AS column_name",
            "place",
            f"string({column}) AS top_value",
            "row_count",
        )
        for column, df in tables_by_column.items()
    )


def order_time_range(spark: SparkSession, source: Source) -> DataFrame:
    """Return the earliest and latest purchase timestamps and the interval between them."""
    orders = parse_timestamps(Exports(spark, source).orders, [PURCHASED])
    column_renames = {"row_count": "order_count", "timed_rows": "timed_orders"}
    return profiling.time_range(orders, PURCHASED).withColumnsRenamed(column_renames)


def first_and_last_orders(
    spark: SparkSession, source: Source, *, n: int = 10
) -> DataFrame:
    """Return the `n` earliest and `n` latest orders to help spot outlier dates."""
    orders = Exports(spark, source).orders.select("order_id", "order_status", PURCHASED)
    timestamped_orders = with_non_null_column(orders, PURCHASED, parse_time(PURCHASED))
    return ranking.head_tail(timestamped_orders, [PURCHASED, "order_id"], n)


def sample_orders(
    spark: SparkSession, source: Source, *, n: int = 10, seed: int = 0
) -> DataFrame:
    """Randomly sample orders for a spot check. The sample is deterministic for a given seed."""
    orders = Exports(spark, source).orders
    projected = orders.select("order_id", "customer_id", "order_status", PURCHASED)
    sampled = add_purchase_date(ranking.sample_rows(projected, "order_id", n, seed))
    return sampled.drop(PURCHASED).orderBy("purchase_date", "order_id")


def payment_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total and non-positive payment counts and the min, max and mean amounts."""
    value = finite_or_null("payment_value")
    # Average as decimal so the result does not depend on row order.
    mean = F.avg(as_decimal("payment_value", "decimal(28,10)"))
    return Exports(spark, source).payments.agg(
        F.count("*").alias("total_payments"),
        F.count_if(value <= 0).alias("zero_or_negative_payments"),
        F.round(F.min(value), 2).alias("min_payment"),
        F.round(F.max(value), 2).alias("max_payment"),
        F.round(mean, 2).cast("double").alias("avg_payment"),
    )
