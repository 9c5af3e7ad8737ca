"""Set operations on the key columns of two tables, without collecting keys to the driver."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.combining import union_all

# The aggregation keeps one counter per column and distinct value, so memory grows with batch width.
_COLUMNS_PER_BATCH = 8


def key_overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row with the distinct counts, bounds and overlap of two tables' non-null keys.

    A tagged union computes both set differences and the intersection in one shuffle.
    """
    tagged = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    membership = (
        tagged.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.expr("any(is_left) AS in_left"), F.expr("any(NOT is_left) AS in_right"))
    )
    return membership.selectExpr(
        "count_if(in_left) AS left_keys",
        f"min({key}) FILTER (WHERE in_left) AS left_min",
        f"max({key}) FILTER (WHERE in_left) AS left_max",
        "count_if(in_right) AS right_keys",
        f"min({key}) FILTER (WHERE in_right) AS right_min",
        f"max({key}) FILTER (WHERE in_right) AS right_max",
        "count_if(NOT in_right) AS left_only",
        "count_if(NOT in_left) AS right_only",
        "count_if(in_left AND in_right) AS shared_keys",
        "count(*) AS all_keys",
    )


def combined_domain(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each column's distinct non-null values across two tables with the same columns.

    The result has `kind` (the column name), `value` (as a string) and the column's `domain_size`.
    """
    combined = left.unionByName(right).select(
        *(F.col(name).cast("string") for name in left.columns)
    )
    values = (
        combined.unpivot([], left.columns, "kind", "value")
        .filter("value IS NOT NULL")
        .distinct()
    )
    domain_sizes = values.groupBy("kind").agg(F.count("*").alias("domain_size"))
    return values.join(F.broadcast(domain_sizes), "kind")


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each child `key_value` with no matching parent, including null, and its `row_count`.

    Keys are aggregated before the join to avoid skew from hot keys and nulls.
    """
    key_counts = child.groupBy(F.col(foreign_key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    parent_keys = parent.select(F.col(parent_key).alias("key_value"))
    return key_counts.join(parent_keys, "key_value", "left_anti")


def missing_lookup_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Summarize lookup coverage in one row: used, lookup and missing keys, and null-key rows."""
    source_counts = df.groupBy(key).agg(F.count("*").alias("uses"))
    lookup_counts = lookup.groupBy(key).agg(F.count("*").alias("listings"))
    missing_key = f"IF(listings IS NULL, {key}, NULL)"
    return source_counts.join(lookup_counts, key, "full").selectExpr(
        f"count({key}) FILTER (WHERE uses > 0) AS used_keys",
        "count(listings) AS lookup_keys",
        f"count({missing_key}) AS missing_count",
        f"sort_array(collect_list({missing_key})) AS missing_keys",
        f"coalesce(sum(uses) FILTER (WHERE {key} IS NULL), 0) AS null_rows",
    )


def _batch_tables(tables: Mapping[str, DataFrame]) -> list[dict[str, DataFrame]]:
    """Batch tables by column count using first-fit bin packing."""
    batches: list[dict[str, DataFrame]] = []
    for name, table in tables.items():
        for batch in batches:
            if (
                sum(len(df.columns) for df in (table, *batch.values()))
                <= _COLUMNS_PER_BATCH
            ):
                batch[name] = table
                break
        else:
            batches.append({name: table})
    return batches


def _value_counts(tables: Iterable[DataFrame], first: int) -> DataFrame:
    """Return the `count` of each non-null `value`, as a string, in every column that contains it.

    `number` is the column index, starting at `first`, and `owner` is the index of its table's first
    column. Counts are aggregated in wide format, so the value is the only shuffle key and partial
    aggregation still reduces a hot value to one row per task.
    """
    value_dfs, count_exprs = [], []
    for table in tables:
        table_offset = first + len(count_exprs)
        string_values = F.array(
            *(F.col(column).cast("string") for column in table.columns)
        )
        unpivoted = table.select(F.posexplode(string_values).alias("place", "value"))
        value_dfs.append(
            unpivoted.select("value", (F.col("place") + table_offset).alias("number"))
        )
        count_exprs += [
            f"struct({table_offset} AS owner, {index} AS number, count_if(number = {index}) AS count)"
            for index in range(table_offset, table_offset + len(table.columns))
        ]
    by_value = union_all(value_dfs).dropna().groupBy("value")
    counts = by_value.agg(F.array(*map(F.expr, count_exprs)).alias("uses"))
    return counts.select("value", F.inline("uses")).filter("count > 0")


def profile_join_candidates(candidates: Mapping[str, DataFrame]) -> DataFrame:
    """Return join statistics for each ordered cross-table pair of columns that share a value.

    Each table is scanned and shuffled once, and no join is run. Column pairs are generated from a
    list per distinct value that has at most one entry per column.
    """
    column_names, batch_counts = [], []
    for batch in _batch_tables(candidates):
        batch_counts.append(_value_counts(batch.values(), first=len(column_names)))
        column_names += [
            f"{name}.{column}"
            for name, table in batch.items()
            for column in table.columns
        ]
    # Each batch is partitioned by value and so is their union, so the groupBy needs no shuffle.
    pairs = (
        union_all(batch_counts)
        .groupBy("value")
        .agg(F.collect_list(F.struct("owner", "number", "count")).alias("uses"))
        .selectExpr("explode(uses) AS one", "uses")
        .selectExpr("one", "explode(uses) AS other")
        .filter("one.owner != other.owner OR one.number = other.number")
        .groupBy(
            F.col("one.number").alias("from_number"),
            F.col("other.number").alias("to_number"),
        )
        .agg(
            F.count("*").alias("shared_values"),
            F.expr("sum(one.count) AS matched_rows"),
            F.expr("sum(one.count * other.count) AS join_rows"),
            F.expr("IF(max(one.count) > 1, 'many', 'one') AS one_side"),
            F.expr("IF(max(other.count) > 1, 'many', 'one') AS other_side"),
        )
        .withColumn("from_column", F.get(F.lit(column_names), "from_number"))
        .withColumn("to_column", F.get(F.lit(column_names), "to_number"))
    )
    # A column shares all its values with itself, so the maximum is its distinct count.
    distinct_count = F.max("shared_values").over(Window.partitionBy("from_column"))
    cross_table_pairs = pairs.withColumn("from_values", distinct_count).filter(
        "from_column != to_column"
    )
    return cross_table_pairs.selectExpr(
        "from_column",
        "to_column",
        "from_values",
        "shared_values",
        "100D * shared_values / from_values AS containment_pct",
        "matched_rows",
        "join_rows",
        "concat(one_side, '_to_', other_side) AS cardinality",
    )
