"""Atomic writes using versioned directories.

Each write goes to a new numbered directory and is published by creating an empty marker file.
Nothing is renamed or overwritten, so writes are also atomic on object stores and never affect
concurrent readers. Cleaning up old versions is left to the storage owner. Concurrent writers are
not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import dedup_keep_first
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import literal_table, write_parquet

# Merges rows from multiple batches, each tagged with its batch's `_version`, into one row per key.
Merge = Callable[[DataFrame], DataFrame]

_MARKER = "_PUBLISHED"
_VERSION_NAME = re.compile(r"v(\d+)-[0-9a-f]+")


class NotPublishedError(FileNotFoundError):
    """Raised when the requested data has not been published by a completed job."""


@dataclass(frozen=True)
class VersionStore:
    """Manages the version directories under a root directory."""

    root: Location

    def listed(self) -> Iterator[tuple[int, Location]]:
        """Yield the number and directory of each version, published or not, newest first."""
        for version_dir in reversed(self.root.children()):
            if match := _VERSION_NAME.fullmatch(version_dir.name):
                yield int(match[1]), version_dir

    def newest_first(self) -> Iterator[tuple[int, Location]]:
        """Yield the number and directory of each published version, newest first."""
        return (
            (version, version_dir)
            for version, version_dir in self.listed()
            if (version_dir / _MARKER).exists()
        )

    def current(self) -> Location:
        """Return the directory of the latest published version."""
        for _, version_dir in self.newest_first():
            return version_dir
        raise NotPublishedError(f"Nothing has been published in {self.root.path}")

    def next_number(self) -> int:
        return next((version + 1 for version, _ in self.newest_first()), 0)

    @contextmanager
    def draft(self, version: int | None = None) -> Iterator[Location]:
        """Yield a new version directory, publishing it on success and deleting it on error."""
        version = self.next_number() if version is None else version
        version_dir = self.root / f"v{version:010d}-{uuid.uuid4().hex}"
        try:
            yield version_dir
        except Exception:
            version_dir.remove()
            raise
        (version_dir / _MARKER).touch()


def replace_table(df: DataFrame, table: Location) -> DataFrame:
    """Atomically replace the table's contents with `df`, as Parquet, and read it back."""
    with VersionStore(table).draft() as version_dir:
        return write_parquet(df, version_dir.path)


def resolve_current_location(dataset: Location) -> Location:
    """Return the current version's directory, or `dataset` itself if it is unversioned."""
    return (
        VersionStore(dataset).current()
        if dataset.holds(f"v{'[0-9]' * 10}-*")
        else dataset
    )


def upsert_by_key(*key_cols: str) -> Merge:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda df: dedup_keep_first(df, key_cols, [F.desc("_version")])


class _Part(NamedTuple):
    """Data files covering batches `first` through `last`, inclusive."""

    first: int
    last: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """An incrementally updated table whose write cost scales with batch size, not table size.

    With `merge`, each batch has one row per key and batches are merged on read. A snapshot is
    written every `snapshot_every` batches to keep reads fast. Without `merge`, the table is
    append-only, and every `snapshot_every` parts covering the same number of batches are compacted
    into one. Read and write amplification then grow only logarithmically with the batch count.
    """

    root: Location
    schema: str
    merge: Merge | None = None
    snapshot_every: int = 32

    def _live_parts(self) -> list[_Part]:
        parts: list[_Part] = []
        for version, version_dir in VersionStore(self.root).listed():
            if (not parts or version < parts[-1].first) and (
                version_dir / _MARKER
            ).exists():
                (data_dir,) = version_dir.children()
                since_version = data_dir.name.removeprefix("since-")
                first_version = {"changes": version, "snapshot": 0}.get(
                    data_dir.name, since_version
                )
                parts.append(_Part(int(first_version), version, data_dir.path))
        return parts

    def _parts_to_fold(self, version: int) -> list[_Part]:
        """Return the parts to compact together with the batch for `version`."""
        if self.merge:
            parts = self._live_parts()
            return parts if len(parts) >= self.snapshot_every else []
        span, fan_in = 1, max(self.snapshot_every, 2)
        while (version + 1) % (span * fan_in) == 0:
            span *= fan_in
        return (
            [p for p in self._live_parts() if p.last > version - span]
            if span > 1
            else []
        )

    def _stored(self, parts: Sequence[_Part]) -> DataFrame:
        spark = self.root.spark
        schema = f"{self.schema}, _version long"
        if not parts:
            return literal_table(spark, [], schema)
        return spark.read.schema(schema).parquet(*(part.path for part in parts))

    def read(
        self, narrow: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the table as of the last published batch. `narrow` filters keys before merging."""
        parts = self._live_parts()
        df = narrow(self._stored(parts))
        return (self.merge(df) if self.merge and len(parts) > 1 else df).drop(
            "_version"
        )

    def write(self, batch_df: DataFrame, version: int | None = None) -> None:
        """Publish a batch. An already published `version` is treated as a replay and ignored."""
        version_store = VersionStore(self.root)
        next_version = version_store.next_number()
        version = next_version if version is None else version
        if version < next_version:
            # A stream commits its state only if the batch is computed, so write to the noop sink.
            batch_df.write.format("noop").mode("append").save()
            return
        metadata_cols = {"_version": F.lit(version).cast("long")}
        df = batch_df.withColumns(metadata_cols)
        part_name = "changes"
        if parts_to_compact := self._parts_to_fold(version):
            df = df.unionByName(self._stored(parts_to_compact))
            part_name = f"since-{parts_to_compact[-1].first}"
            if self.merge:
                df = self.merge(df).withColumns(metadata_cols)
                part_name = "snapshot"
        with version_store.draft(version) as version_dir:
            df.write.parquet((version_dir / part_name).path)
