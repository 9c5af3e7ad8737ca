"""Warehouse storage layout, reads and writes.

    <warehouse>/v0000000007-<id>/_PUBLISHED
                                /dim_sellers/destination=loaded/*.parquet
                                /dim_sellers/destination=quarantined/*.parquet
                                /fact_orders/destination=loaded/purchase_month=2017-01-01/*.parquet

A table and its quarantine are two partitions of one write, so rows are computed once and each
lands in exactly one partition. A version may contain a subset of the tables; each table is read
from the latest published version that contains it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.times import month_start
from tallyhouse.operators.constraints import IS_ACCEPTED, REASONS
from tallyhouse.session import map_concurrently
from tallyhouse.sources.csv_files import RAW_RECORD
from tallyhouse.sources.files import Location
from tallyhouse.sources.schemas import PURCHASE_MONTH, PURCHASED
from tallyhouse.sources.versions import NotPublishedError, VersionStore
from tallyhouse.warehouse.tables import RAW_COLUMN, TABLES
from tallyhouse.warehouse.views import VIEWS

DESTINATION_COLUMN = "destination"
LOADED, QUARANTINED = "loaded", "quarantined"

_SCHEMA_FILE = "_schema.json"

# Hexadecimal ids dominate the data size. Zstandard halves them; Snappy barely compresses them.
_COMPRESSION = "zstd"


def with_destination(checked: DataFrame) -> DataFrame:
    """Add the `destination` column. Raw values are kept only for quarantined rows."""
    columns = {
        DESTINATION_COLUMN: F.expr(f"IF({IS_ACCEPTED}, '{LOADED}', '{QUARANTINED}')")
    }
    if RAW_COLUMN in checked.columns:
        columns[RAW_COLUMN] = F.expr(f"IF({IS_ACCEPTED}, NULL, {RAW_COLUMN})")
    return checked.withColumns(columns)


def write_table(
    checked: DataFrame,
    folder: Location,
    measures: Sequence[Column],
    by_purchase: bool = False,
) -> dict[str, Any]:
    """Write checked rows and return the named aggregates in `measures`, observed in the same pass.

    The schema is saved alongside the data so that an empty table can still be read.
    """
    df = with_destination(checked)
    partition_cols = [DESTINATION_COLUMN]
    observation = Observation()
    if by_purchase:
        partition_cols.append(PURCHASE_MONTH)
        month = F.when(F.expr(IS_ACCEPTED), month_start(F.col(PURCHASED).cast("date")))
        # Rebalance to limit the file count per month while still splitting skewed months.
        df = df.withColumn(PURCHASE_MONTH, month).hint("rebalance", PURCHASE_MONTH)
    # Metrics observed before a shuffle are lost if Spark prunes that shuffle as empty.
    df = df.observe(observation, *measures)
    if by_purchase:
        df = df.sortWithinPartitions(*partition_cols, PURCHASED)
    df.write.partitionBy(*partition_cols).parquet(folder.path, compression=_COMPRESSION)
    (folder / _SCHEMA_FILE).write_text(df.schema.json())
    return observation.get


class Warehouse:
    """A snapshot of the warehouse tables as of the time it was opened."""

    def __init__(self, spark: SparkSession, folders: Mapping[str, Location]) -> None:
        self.spark = spark
        self._folders = dict(folders)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, warehouse_dir: str) -> Warehouse:
        folders: dict[str, Location] = {}
        for _, version_dir in VersionStore(
            Location(spark, warehouse_dir)
        ).newest_first():
            folders = {
                table_dir.name: table_dir for table_dir in version_dir.children()
            } | folders
            if folders.keys() >= TABLES.keys():
                break
        if not folders:
            raise NotPublishedError(f"Nothing has been published in {warehouse_dir}")
        return cls(spark, folders)

    @property
    def table_names(self) -> list[str]:
        return [name for name in TABLES if name in self._folders]

    def _partition(self, name: str, destination: str) -> DataFrame:
        if name not in self._folders:
            raise NotPublishedError(f"The table {name} has not been published")
        if name not in self._opened:
            folder = self._folders[name]
            schema = StructType.fromJson(
                json.loads((folder / _SCHEMA_FILE).read_text())
            )
            self._opened[name] = self.spark.read.schema(schema).parquet(folder.path)
        return self._opened[name].filter(f"{DESTINATION_COLUMN} = '{destination}'")

    def table(self, name: str) -> DataFrame:
        """Return a table's loaded rows, or a view over the loaded tables."""
        if name in VIEWS:
            return VIEWS[name](self.table)
        return self._partition(name, LOADED).drop(
            DESTINATION_COLUMN, REASONS, RAW_COLUMN, RAW_RECORD
        )

    def quarantine(self, name: str) -> DataFrame:
        """Return a table's rejected rows with their `reasons` and any `raw` values or record."""
        return self._partition(name, QUARANTINED).drop(DESTINATION_COLUMN)

    def as_exports(self) -> dict[str, DataFrame]:
        """Return the loaded tables as a source for jobs that don't need the raw indicator feeds."""
        exports = {TABLES[name].export: self.table(name) for name in self.table_names}
        exports.pop("indicator_feeds", None)
        if "public_holidays" in exports:
            holidays = exports["public_holidays"].filter("is_holiday = 1")
            exports["public_holidays"] = holidays.withColumnRenamed(
                "purchase_date", "holiday_date"
            )
        return exports

    def register(self) -> None:
        """Register each table as a temp view, plus the warehouse views if all tables exist."""
        names = self.table_names
        if len(names) == len(TABLES):
            names += VIEWS
        map_concurrently(
            self.spark,
            lambda name: self.table(name).createOrReplaceTempView(name),
            names,
        )


def query_warehouse(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Run Spark SQL over the published tables and views."""
    Warehouse.open(spark, warehouse_dir).register()
    return spark.sql(sql)
