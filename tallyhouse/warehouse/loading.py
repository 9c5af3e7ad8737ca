"""Atomic multi-table warehouse loads with row count reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import functions as F

from tallyhouse.operators.constraints import IS_ACCEPTED, MALFORMED, REASONS
from tallyhouse.operators.counting import RowCounter
from tallyhouse.session import map_concurrently
from tallyhouse.sources.files import Location
from tallyhouse.sources.tables import LOAD_TIME
from tallyhouse.sources.versions import VersionStore
from tallyhouse.warehouse.staging import Staging
from tallyhouse.warehouse.store import Warehouse, write_table

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """Row counts for one table load, where read = removed + rejected + loaded."""

    table_name: str
    rows_read: int
    rows_removed: int
    rows_rejected: int
    rows_loaded: int


LOAD_COUNTS_SCHEMA = """
    table_name string, rows_read bigint, rows_removed bigint, rows_rejected bigint,
    rows_loaded bigint"""


class LoadRefused(RuntimeError):
    """Raised when a strict load finds constraint violations. Nothing is published."""

    def __init__(self, counts: Sequence[LoadCounts]) -> None:
        self.rejected = {
            c.table_name: c.rows_rejected for c in counts if c.rows_rejected
        }
        super().__init__(f"Rows that break the constraints, by table: {self.rejected}")


def _load_table(staging: Staging, name: str, version_dir: Location) -> LoadCounts:
    """Write one table and its quarantine, collecting row counts in the same pass."""
    spec = staging.tables[name]
    counter = RowCounter(staging.exports[spec.export]) if spec.drops_repeats else None
    checked_df = staging.checked(name, counter.rows if counter else None)
    measures = (
        F.expr("count(*) AS checked"),
        F.expr(f"count_if({IS_ACCEPTED}) AS loaded"),
        F.count_if(F.array_contains(REASONS, MALFORMED)).alias("malformed"),
        *(
            F.expr(f"{aggregate}(IF({IS_ACCEPTED}, {expression}, NULL)) AS {label}")
            for label, aggregate, expression in spec.figures
        ),
    )
    if spec.stamped:
        checked_df = checked_df.withColumn(LOAD_TIME, F.current_timestamp())
    metrics = write_table(checked_df, version_dir / name, measures, spec.by_purchase)

    checked, loaded, malformed = map(metrics.pop, ("checked", "loaded", "malformed"))
    read = counter.total() + malformed if counter and checked > malformed else checked
    counts = LoadCounts(name, read, read - checked, checked - loaded, loaded)
    log.info("%s: read %d, removed %d repeats, rejected %d, loaded %d", *counts)
    for label, value in metrics.items():
        log.info("%s: %s = %s", name, label, value)
    return counts


def _load_in_dependency_order(
    staging: Staging, names: Sequence[str], version_dir: Location
) -> list[LoadCounts]:
    """Load tables concurrently, parents first, so foreign key checks can reuse written keys."""
    dependencies = {
        name: [
            fk.parent for fk in staging.tables[name].foreign_keys if fk.parent in names
        ]
        for name in names
    }
    sorter = TopologicalSorter(dependencies)
    counts = {}
    sorter.prepare()

    def load(name: str) -> None:
        counts[name] = _load_table(staging, name, version_dir)
        if any(name in parents for parents in dependencies.values()):
            loaded_df = Warehouse(version_dir.spark, {name: version_dir / name}).table(
                name
            )
            staging.use_written(name, loaded_df, counts[name].rows_loaded)

    while ready := sorter.get_ready():
        map_concurrently(version_dir.spark, load, ready)
        sorter.done(*ready)
    return [counts[name] for name in names]


def load_tables(
    staging: Staging,
    names: Sequence[str],
    root: Location,
    *,
    strict: bool = False,
    verify: Callable[[Warehouse, Sequence[LoadCounts]], None] | None = None,
) -> tuple[Warehouse, list[LoadCounts]]:
    """Load the named tables and publish them atomically as a new version.

    A failed or interrupted run publishes nothing and is safe to retry. In `strict` mode, any
    rejected row aborts the load. So does an exception from `verify`, which runs on the written
    files before they become visible to readers.
    """
    with VersionStore(root).draft() as version_dir:
        counts = _load_in_dependency_order(staging, names, version_dir)
        if strict and any(count.rows_rejected for count in counts):
            raise LoadRefused(counts)
        if verify:
            verify(
                Warehouse(root.spark, {name: version_dir / name for name in names}),
                counts,
            )
    return Warehouse.open(root.spark, root.path), counts
