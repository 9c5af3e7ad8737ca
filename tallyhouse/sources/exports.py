"""Read the marketplace exports with explicit schemas."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import conform_columns, parse_timestamps
from tallyhouse.operators.holidays import national_holidays
from tallyhouse.period import Period
from tallyhouse.sources.csv_files import RAW_RECORD, CsvDataset, read_csv
from tallyhouse.sources.feeds import read_feed_files
from tallyhouse.sources.files import Location, escape_glob
from tallyhouse.sources.schemas import (
    EXPORT_SCHEMAS,
    PREPARED_SCHEMAS,
    PURCHASE_MONTH,
    REVIEW_TIMES,
)

log = logging.getLogger(__name__)

# A directory of exports, or a mapping from export name to DataFrame.
Source = str | Mapping[str, DataFrame]

DEFAULT_BYTES_PER_BATCH = 64 * 1024**3

_SCHEMAS = EXPORT_SCHEMAS | PREPARED_SCHEMAS


def read_reviews_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read review CSVs as one typed row per record, preserving comments and parsing timestamps."""
    records = read_csv(
        spark, path, EXPORT_SCHEMAS["raw_reviews"], position="source_row"
    )
    return parse_timestamps(records, REVIEW_TIMES)


class _OpenedExport(NamedTuple):
    rows: DataFrame
    malformed: DataFrame | None = None


def _export_property(name: str) -> property:
    return property(lambda exports: exports[name], doc=f"The `{name}` export.")


class Exports:
    """Lazy reader for the exports in a source.

    In a source directory, each export is a file or directory named `<name>.parquet` or
    `<name>.csv`. A directory named just `<name>` is read as CSV, or as JSON for the feeds. The
    holidays export is optional. Malformed CSV records are quarantined and counted in a warning.

    Each export is listed once, so all plans built from one instance see the same files. Parquet
    exports named in `streamed` are read as file streams instead, with any backlog split into
    micro-batches of about `bytes_per_batch`.
    """

    orders = _export_property("raw_orders")
    items = _export_property("raw_order_items")
    payments = _export_property("raw_payments")
    reviews = _export_property("raw_reviews")
    customers = _export_property("raw_customers")
    sellers = _export_property("raw_sellers")
    products = _export_property("raw_products")
    geolocation = _export_property("raw_geolocation")
    feeds = _export_property("indicator_feeds")
    categories = _export_property("category_names")
    states = _export_property("state_figures")
    holidays = _export_property("public_holidays")

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        streamed: Sequence[str] = (),
        bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
    ) -> None:
        self.spark = spark
        self._source = source
        self._opened = {
            name: _OpenedExport(self._stream(name, bytes_per_batch))
            for name in streamed
        }
        self._opening = {name: Lock() for name in _SCHEMAS}

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_once(name).rows

    def _open_once(self, name: str) -> _OpenedExport:
        with self._opening[name]:
            if name not in self._opened:
                self._opened[name] = self._open(name)
        return self._opened[name]

    def malformed(self, name: str) -> DataFrame | None:
        """Return the export's malformed records with their `raw_record`, if there are any."""
        return self._open_once(name).malformed

    def orders_in(self, period: Period) -> DataFrame:
        """Return a superset of the orders in `period`, pruning month partitions where possible."""
        source_df = (
            self._source.get("raw_orders")
            if isinstance(self._source, Mapping)
            else None
        )
        if source_df is None or PURCHASE_MONTH not in source_df.columns:
            return self.orders
        partition_filter = F.col(PURCHASE_MONTH).between(
            period.start.replace(day=1), period.end
        )
        return conform_columns(
            source_df.filter(partition_filter), _SCHEMAS["raw_orders"]
        )

    @property
    def _folder(self) -> Location:
        return Location(self.spark, os.fspath(self._source))

    def _open(self, name: str) -> _OpenedExport:
        if not isinstance(self._source, Mapping):
            return self._read(name)
        if name not in self._source:
            raise FileNotFoundError(f"The given tables do not include {name}")
        return _OpenedExport(conform_columns(self._source[name], _SCHEMAS[name]))

    def _read_csv(self, name: str, dataset: Location) -> _OpenedExport:
        records = CsvDataset(self.spark, dataset.path).read(
            _SCHEMAS[name], position="source_row"
        )
        malformed = records.filter(F.col(RAW_RECORD).isNotNull())
        if count := malformed.count():
            log.warning(
                "%s has %d malformed records, which take no part", dataset.path, count
            )
            return _OpenedExport(
                records.filter(F.col(RAW_RECORD).isNull()).drop(RAW_RECORD), malformed
            )
        return _OpenedExport(records.drop(RAW_RECORD))

    def _read(self, name: str) -> _OpenedExport:
        parquet, csv, no_ext = (
            self._folder / f"{name}{ext}" for ext in (".parquet", ".csv", "")
        )
        if parquet.exists():
            return _OpenedExport(
                self.spark.read.schema(_SCHEMAS[name]).parquet(parquet.path)
            )
        if csv.exists():
            return self._read_csv(name, csv)
        if no_ext.exists() and name == "indicator_feeds":
            return _OpenedExport(read_feed_files(self.spark, no_ext.path))
        if no_ext.exists():
            return self._read_csv(name, no_ext)
        if name == "public_holidays":
            log.warning(
                "There is no export of holidays; using the national holidays by rule"
            )
            return _OpenedExport(national_holidays(self.spark))
        raise FileNotFoundError(f"Neither {parquet.path} nor {csv.path} exists")

    def _stream(self, name: str, bytes_per_batch: int) -> DataFrame:
        if not (parquet := self._folder / f"{name}.parquet").exists():
            raise FileNotFoundError(f"{parquet.path} does not exist")
        # A file stream requires a directory or a glob. Use a glob so a single file works too.
        base_dir = escape_glob(self._folder.path.rstrip("/"))
        return (
            self.spark.readStream.schema(EXPORT_SCHEMAS[name])
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(f"{base_dir}/{{{name}.parquet}}")
        )
