"""Join, union and broadcast helpers that handle data skew."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.workspace import MaterializedTable, materialize_table

# Limit broadcasts to a few tens of megabytes, based on either the row count and uncompressed size
# or the file size.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_VALUE_BYTES = 32 * 1024**2
MAX_BROADCAST_BYTES = 8 * 1024**2

# Lower bound on the target number of rows per salt bucket.
MIN_SALTED_ROWS = 100


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_single_row_frames(*dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of at most one row each into exactly one row, without a join."""
    unioned = union_all(dfs)
    return unioned.selectExpr(
        *(f"first(`{name}`, true) AS `{name}`" for name in unioned.columns)
    )


def aggregate_into_rows(
    df: DataFrame,
    label: str,
    rows: Mapping[str, Sequence[Column]],
    *shared_aggs: Column,
) -> DataFrame:
    """Compute one row per named list of aggregates in a single scan, even if `df` is empty.

    The lists must share a schema. Names go in the `label` column; `shared_aggs` repeat on each row.
    """
    structs = [F.struct(F.lit(name).alias(label), *aggs) for name, aggs in rows.items()]
    wide_df = df.agg(*shared_aggs, F.array(*structs).alias("_rows"))
    long_df = wide_df.select(*wide_df.columns[:-1], F.inline_outer("_rows"))
    return long_df.select(label, *(name for name in long_df.columns if name != label))


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    base_bytes = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            base_bytes,
        )
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value,
            base_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return F.coalesce(array_bytes, base_bytes)
    if isinstance(kind, StringType | BinaryType):
        return base_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    return base_bytes


def materialize_with_size(df: DataFrame, **measures: Column) -> MaterializedTable:
    """Call `materialize_table` with an extra `bytes` measure: the estimated uncompressed size."""
    row_bytes = sum(
        _estimate_value_bytes(df[f"`{field.name}`"], field.dataType)
        for field in df.schema
    )
    return materialize_table(
        df, bytes=F.coalesce(F.sum(row_bytes), F.lit(0)), **measures
    )


def is_broadcastable(materialized: MaterializedTable) -> bool:
    """Return whether a table from `materialize_with_size` is small enough to broadcast."""
    return (
        materialized.rows <= MAX_BROADCAST_ROWS
        and materialized.measures["bytes"] <= MAX_BROADCAST_VALUE_BYTES
    )


def with_broadcast_hint(materialized: MaterializedTable) -> DataFrame:
    """Return a table from `materialize_with_size`, with a broadcast hint if it is small enough."""
    return (
        F.broadcast(materialized.table)
        if is_broadcastable(materialized)
        else materialized.table
    )


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a fixed-width table if its known row count is within the limit."""
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable_by_estimate(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the broadcast limit."""
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def broadcast_lookup(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a lookup's estimated size is small, regardless of session config.

    Join keys like state or category have low cardinality, so a shuffle would limit parallelism.
    """
    return F.broadcast(df) if is_broadcastable_by_estimate(df) else df


def stored_lookup(df: DataFrame) -> DataFrame:
    """Eagerly materialize a lookup and, if it is small, add a broadcast hint to avoid a shuffle."""
    return with_broadcast_hint(materialize_with_size(df))


def filter_by_batch_keys(df: DataFrame, delivery: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` is in the `delivery` batch. A small batch avoids shuffling `df`."""
    return df.join(stored_lookup(delivery.select(key).distinct()), key, "left_semi")


def join_aggregate(
    rows: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join rows to an aggregate over `keys`. Null keys match, as they do when grouping.

    A plain join would reuse the aggregate's partitioning, which prevents adaptive query execution
    (AQE) from splitting skewed partitions. The null-safe condition forces a new shuffle on both
    sides, so a hot key can be spread across tasks.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    condition = reduce(
        operator.and_, conditions if also is None else [*conditions, also]
    )
    return rows.join(agg_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_salted(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    size: str,
    vary: Column,
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Join rows to `groups`, which has one row per `key` with its row count in the `size` column.

    `groups` is materialized eagerly and broadcast if small, unless `may_broadcast` is false.
    Otherwise, keys larger than an average partition are salted by the hash of `vary`, and their
    `groups` row is replicated for each salt. There are fewer such hot keys than partitions, so
    their list is always broadcast. Only inner and left joins are supported; null keys never match.
    """
    materialized = materialize_with_size(
        groups, total=F.coalesce(F.sum(size), F.lit(0))
    )
    if may_broadcast and is_broadcastable(materialized):
        return rows.join(F.broadcast(materialized.table), key, how)
    rows_per_bucket = max(
        materialized.measures["total"] / shuffle_partitions(rows.sparkSession),
        MIN_SALTED_ROWS,
    )
    num_buckets = F.greatest(F.ceil(F.col(size) / rows_per_bucket), F.lit(1))
    hot_keys = materialized.table.select(
        F.xxhash64(key).alias("_hot"), num_buckets.alias("_parts")
    )
    hot_keys = F.broadcast(
        hot_keys.filter("_parts > 1")
        .groupBy("_hot")
        .agg(F.min("_parts").alias("_parts"))
    )
    salt = F.pmod(F.xxhash64(vary), F.coalesce("_parts", F.lit(1)))
    salted = rows.join(hot_keys, F.xxhash64(key) == F.col("_hot"), "left").withColumn(
        "_salt", salt
    )
    replicated = materialized.table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted.drop("_hot", "_parts")
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )
