"""Data quality checks over a set of tables. Each check compares a count against thresholds."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.combining import union_all
from tallyhouse.operators.constraints import ForeignKey
from tallyhouse.period import Period
from tallyhouse.session import map_concurrently, is_unreadable_input
from tallyhouse.sources.tables import literal_table

log = logging.getLogger(__name__)

PASS, FAIL, REVIEW = "PASS", "FAIL", "REVIEW"

_DUPLICATES = "duplicates"
_REPORT_SCHEMA = "check_name string, subject string, observed bigint, status string"


@dataclass(frozen=True)
class QualityCheck:
    """A count over one table that must be between `at_least` and `at_most` (None for no limit).

    `measure` is a SQL aggregate expression, or a foreign key whose orphan rows are counted.
    """

    name: str
    table: str
    column: str | None
    measure: str | ForeignKey
    at_least: int = 0
    at_most: int | None = 0
    otherwise: str = FAIL

    @property
    def subject(self) -> str:
        return f"{self.table}.{self.column}" if self.column else self.table

    @property
    def is_link(self) -> bool:
        return isinstance(self.measure, ForeignKey)

    @property
    def key(self) -> tuple[str, str] | None:
        """The (table, column) of the referenced or unique key, or None for other check types."""
        if self.is_link:
            return self.measure.parent, self.measure.parent_key
        return (self.table, self.column) if self.name == _DUPLICATES else None

    def status(self, observed: int | None) -> str:
        if observed is None:
            return FAIL
        exceeds_max = self.at_most is not None and observed > self.at_most
        return self.otherwise if exceeds_max or observed < self.at_least else PASS


def check_row_count(
    table: str, at_least: int, at_most: int | None = None
) -> QualityCheck:
    return QualityCheck("row_count", table, None, "count(*)", at_least, at_most)


def check_view(view: str) -> QualityCheck:
    """Check that the view can be queried and returns at least one row."""
    return check_row_count(view, at_least=1)


def check_orphans(table: str, foreign_key: ForeignKey) -> QualityCheck:
    """Check referential integrity. Unlike at load time, a null key counts as an orphan."""
    return QualityCheck("orphans", table, foreign_key.column, foreign_key)


def check_not_null(table: str, column: str) -> QualityCheck:
    return QualityCheck("nulls", table, column, f"count_if({column} IS NULL)")


def check_unique_key(table: str, column: str) -> QualityCheck:
    return QualityCheck(
        _DUPLICATES, table, column, f"count(*) - count(DISTINCT {column})"
    )


def check_value_range(table: str, column: str, low: int, high: int) -> QualityCheck:
    """Check that all values are within the inclusive range. Nulls are not violations."""
    return QualityCheck(
        "range", table, column, f"count_if({column} NOT BETWEEN {low} AND {high})"
    )


def check_outlier_budget(
    table: str, column: str, low: int, high: int, budget: int
) -> QualityCheck:
    """Flag the column for review if `budget` or more values are out of range."""
    range_check = check_value_range(table, column, low, high)
    return replace(range_check, at_most=budget - 1, otherwise=REVIEW)


def check_date_range(table: str, column: str, period: Period) -> QualityCheck:
    """Flag the column for review if any timestamp is outside the period."""
    in_period = period.contains_sql(f"date({column})")
    return QualityCheck(
        "range", table, column, f"count_if(NOT {in_period})", otherwise=REVIEW
    )


def _group_checks_by_query(checks: Sequence[QualityCheck]) -> list[list[QualityCheck]]:
    """Group checks by referenced key to share a shuffle, or otherwise by table to share a scan."""
    referenced_keys = {check.key for check in checks if check.is_link}
    groups: dict[tuple[str, str] | str, list[QualityCheck]] = {}
    for check in checks:
        groups.setdefault(
            check.key if check.key in referenced_keys else check.table, []
        ).append(check)
    return list(groups.values())


def _count_key_violations(
    get_table: Callable[[str], DataFrame], checks: Sequence[QualityCheck]
) -> DataFrame:
    """Count orphans and duplicates for one key, using each table's row count per key value.

    This needs no join, and partial aggregation reduces a hot key to one row per task.
    """
    parent_key = checks[0].key
    check_sources = [(check.table, check.column) for check in checks]
    source_ids = {
        source: source_id
        for source_id, source in enumerate(dict.fromkeys([parent_key, *check_sources]))
    }
    key_values = union_all(
        get_table(name).select(
            F.col(column).alias("value"), F.lit(source_id).alias("side")
        )
        for (name, column), source_id in source_ids.items()
    )
    key_counts = key_values.groupBy("value").agg(
        *(
            F.expr(f"count_if(side = {source_id}) AS rows_{source_id}")
            for source_id in source_ids.values()
        )
    )
    in_parent = f"value IS NOT NULL AND rows_{source_ids[parent_key]} > 0"
    violation_exprs = (
        (
            f"IF({in_parent}, 0, rows_{source_id})"
            if check.is_link
            else f"rows_{source_id} - int({in_parent})"
        )
        for check, source_id in zip(checks, map(source_ids.get, check_sources))
    )
    return key_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0)" for expr in violation_exprs)
    )


def _count_violations(
    get_table: Callable[[str], DataFrame], checks: Sequence[QualityCheck]
) -> DataFrame:
    """Return a single row with one count per check, computed in a shared query."""
    if any(check.is_link for check in checks):
        return _count_key_violations(get_table, checks)
    return get_table(checks[0].table).selectExpr(*(check.measure for check in checks))


def run_checks(
    spark: SparkSession,
    get_table: Callable[[str], DataFrame],
    checks: Sequence[QualityCheck],
) -> DataFrame:
    """Run the checks and return `check_name`, `subject`, `observed` count and `status` for each.

    `get_table` resolves a table by name. Checks run eagerly, concurrently and independently: checks
    on an unreadable table fail with a null count, and the cause is logged. Any other error, such
    as a cluster failure, is not a data quality problem and is re-raised.
    """

    def compute_counts(group: Sequence[QualityCheck]) -> dict[QualityCheck, int]:
        try:
            return dict(
                zip(group, _count_violations(get_table, group).first(), strict=True)
            )
        except Exception as error:
            if not is_unreadable_input(error):
                raise
            if len({check.table for check in group}) > 1:
                return dict(ChainMap(*(compute_counts([check]) for check in group)))
            log.error("Cannot check %s: %s", ", ".join(c.subject for c in group), error)
            return {}

    observed = ChainMap(
        *map_concurrently(spark, compute_counts, _group_checks_by_query(checks))
    )
    report = [
        (c.name, c.subject, observed.get(c), c.status(observed.get(c))) for c in checks
    ]
    return literal_table(spark, report, _REPORT_SCHEMA)
