"""Validate table constraints by flagging invalid rows, since Parquet does not enforce them.

As in SQL, nulls pass check and foreign key constraints unless the column is also declared not null.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.combining import (
    broadcast_lookup,
    estimate_size_bytes,
    is_broadcastable_by_estimate,
    is_broadcastable,
    join_aggregate,
    materialize_with_size,
    stored_lookup,
    union_all,
)

REASONS = "reasons"
IS_ACCEPTED = f"size({REASONS}) = 0"

# Rejection reasons that are not named after a column.
PRIMARY_KEY = "primary_key"
MALFORMED = "malformed"

# Up to this size, shuffling a table is cheaper than running a separate job to find invalid keys.
SMALL_TABLE_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class Check:
    """A SQL condition that every row must satisfy. Violations are reported under `column`."""

    column: str
    condition: str


@dataclass(frozen=True)
class ForeignKey:
    """The column's values must exist in the `parent_key` column of the `parent` table."""

    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class PrimaryKey:
    """The key must be non-null and unique. All rows that share a duplicate key are flagged."""

    columns: tuple[str, ...]


Rule = Check | ForeignKey | PrimaryKey


def not_null(column: str) -> Check:
    return Check(column, f"{column} IS NOT NULL")


def in_range(column: str, low: int, high: int) -> Check:
    return Check(column, f"{column} BETWEEN {low} AND {high}")


def one_of(column: str, allowed: Sequence[str | int]) -> Check:
    return Check(column, f"{column} IN ({', '.join(map(repr, allowed))})")


def _is_large(df: DataFrame) -> bool:
    return not df.isStreaming and estimate_size_bytes(df) > SMALL_TABLE_BYTES


def _flag_matching_keys(
    rows: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`: true if the row's key is in `keys_df` (which must be distinct), else null."""
    return join_aggregate(
        rows, keys_df.withColumn(flag_col, F.lit(True)), keys_df.columns, "left"
    )


def _flag_duplicate_keys(
    rows: DataFrame, source_df: DataFrame, key: PrimaryKey, flag_col: str
) -> DataFrame:
    """Flag duplicates by joining back only the duplicate keys, normally few enough to broadcast.

    For a large table they are materialized and sized first, because adaptive query execution only
    learns their size after it has started shuffling the rows.
    """
    key_flags = source_df.groupBy(*key.columns).agg(
        F.expr(f"count(*) > 1 AS {flag_col}")
    )
    duplicate_keys = key_flags.filter(flag_col).drop(flag_col)
    return _flag_matching_keys(
        rows,
        stored_lookup(duplicate_keys) if _is_large(source_df) else duplicate_keys,
        flag_col,
    )


def _flag_orphan_keys(
    rows: DataFrame,
    source_df: DataFrame,
    parent: DataFrame,
    fk: ForeignKey,
    flag_col: str,
) -> DataFrame:
    """Flag rows with no parent. If both tables are large, only the orphan keys are joined back."""
    parent_keys = parent.select(F.col(fk.parent_key).alias(fk.column)).distinct()
    if _is_large(source_df) and not is_broadcastable_by_estimate(parent_keys):
        orphan_keys = (
            source_df.select(fk.column)
            .distinct()
            .join(parent_keys, fk.column, "left_anti")
        )
        return _flag_matching_keys(rows, stored_lookup(orphan_keys), flag_col)
    return _flag_matching_keys(
        rows, broadcast_lookup(parent_keys), flag_col
    ).withColumn(flag_col, F.isnull(flag_col))


def _find_key_violations(
    df: DataFrame,
    primary_keys: Sequence[PrimaryKey],
    parents_by_fk: Mapping[ForeignKey, DataFrame],
) -> dict[Rule, DataFrame]:
    """Find duplicate primary keys and orphan foreign keys in a single scan.

    The key values for all rules are stacked, unioned with the parent keys and counted. This needs
    no join or sort, and partial aggregation reduces a hot key to one row per task.
    """
    columns_by_rule = {pk: pk.columns for pk in primary_keys} | {
        fk: (fk.column,) for fk in parents_by_fk
    }
    rule_ids = {rule: rule_id for rule_id, rule in enumerate(columns_by_rule)}
    key_cols = list(
        dict.fromkeys(
            name for rule_cols in columns_by_rule.values() for name in rule_cols
        )
    )
    stack_args = []
    for rule, rule_cols in columns_by_rule.items():
        stack_args += [
            F.lit(rule_ids[rule]),
            *(name if name in rule_cols else F.lit(None) for name in key_cols),
        ]
    stacked_keys = df.select(
        F.stack(F.lit(len(columns_by_rule)), *stack_args).alias("_rule", *key_cols)
    )
    parent_keys = (
        parent.select(F.col(fk.parent_key).alias(fk.column))
        .withColumn("_rule", F.lit(rule_ids[fk]))
        .withColumn("_known", F.lit(True))
        for fk, parent in parents_by_fk.items()
    )
    is_foreign_key = F.col("_rule").isin([rule_ids[fk] for fk in parents_by_fk])
    is_violation = F.when(is_foreign_key, F.count("_known") == 0).otherwise(
        F.count("*") > 1
    )
    key_flags = (
        union_all([stacked_keys, *parent_keys])
        .groupBy("_rule", *key_cols)
        .agg(is_violation.alias("_faulty"))
    )
    violations = materialize_with_size(key_flags.filter("_faulty").drop("_faulty"))
    # Even if the combined violations are too large to broadcast, a single rule's may still fit.
    make_lookup = F.broadcast if is_broadcastable(violations) else stored_lookup
    return {
        rule: make_lookup(
            violations.table.filter(F.col("_rule") == rule_ids[rule]).select(*rule_cols)
        )
        for rule, rule_cols in columns_by_rule.items()
    }


def _violated_rule_names(violation_conditions: Mapping[str, Sequence[str]]) -> Column:
    """Return an array of the rule names for which any SQL violation condition is true."""
    empty_array = "CAST(array() AS array<string>)"
    name_exprs = [
        f"IF({' OR '.join(conditions)}, array('{name}'), {empty_array})"
        for name, conditions in violation_conditions.items()
    ]
    return F.expr(f"concat({', '.join(name_exprs or [empty_array])})")


def enforce_constraints(
    df: DataFrame,
    rules: Sequence[Rule],
    parents: Callable[[str], DataFrame] | None = None,
    stored: Collection[str] = (),
) -> DataFrame:
    """Add a `reasons` column listing the rules that each row violates, in rule order.

    A rule is named after its column, or "primary_key". `parents` resolves a parent table by name.
    Check and foreign key constraints also work on streaming DataFrames.

    For a large table, duplicate and orphan keys are computed eagerly from the key columns alone.
    Its rows are then shuffled only for a rule with too many invalid keys to broadcast.
    `stored` names large parent tables read directly from files. Foreign keys that reference them
    are validated together with the primary key in a single scan of `df`.
    """
    foreign_keys = [rule for rule in rules if isinstance(rule, ForeignKey)]
    if foreign_keys and parents is None:
        raise ValueError(
            f"The foreign key on {foreign_keys[0].column} needs the table {foreign_keys[0].parent}"
        )
    key_violations = {}
    if stored_parents := {
        fk: parents(fk.parent) for fk in foreign_keys if fk.parent in stored
    }:
        key_violations = _find_key_violations(
            df, [rule for rule in rules if isinstance(rule, PrimaryKey)], stored_parents
        )

    flagged = df
    violation_conditions: dict[str, list[str]] = {}
    for index, rule in enumerate(rules):
        flag_col = f"_rule_{index}"
        match rule:
            case Check(column, condition):
                name, violation_sql = column, f"NOT ({condition})"
            case ForeignKey(column, parent):
                if rule in key_violations:
                    flagged = _flag_matching_keys(
                        flagged, key_violations[rule], flag_col
                    )
                else:
                    flagged = _flag_orphan_keys(
                        flagged, df, parents(parent), rule, flag_col
                    )
                name = column
                violation_sql = f"{column} IS NOT NULL AND {flag_col}"
            case PrimaryKey(columns):
                if rule in key_violations:
                    flagged = _flag_matching_keys(
                        flagged, key_violations[rule], flag_col
                    )
                else:
                    flagged = _flag_duplicate_keys(flagged, df, rule, flag_col)
                null_conditions = [f"{column} IS NULL" for column in columns]
                name = PRIMARY_KEY
                violation_sql = " OR ".join([flag_col, *null_conditions])
        violation_conditions.setdefault(name, []).append(violation_sql)
    return flagged.select(
        *df.columns, _violated_rule_names(violation_conditions).alias(REASONS)
    )


def violations_by_key(validated: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count violating rows per `row_key` (the colon-separated key values) and `rule`."""
    row_key = F.concat_ws(":", *(F.col(name).cast("string") for name in key))
    return (
        validated.select(
            row_key.alias("row_key"), F.explode_outer(REASONS).alias("rule")
        )
        .dropna(subset="rule")
        .groupBy("row_key", "rule")
        .agg(F.count("*").alias("row_count"))
    )


def violations_by_rule(validated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows that violate each `rule`, and those that violate only that rule."""
    return (
        validated.select(
            *by, F.size(REASONS).alias("broken"), F.explode_outer(REASONS).alias("rule")
        )
        .dropna(subset="rule")
        .groupBy(*by, "rule")
        .agg(
            F.count("*").alias("rejected_rows"),
            F.expr("count_if(broken = 1) AS sole_cause_rows"),
        )
    )
