"""Duplicate detection: distinguish exact duplicates from conflicting rows with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite_or_null, percentage
from tallyhouse.functions.text import fold_text
from tallyhouse.operators.combining import join_aggregate
from tallyhouse.operators.ranking import top_rows
from tallyhouse.sources.tables import literal_table
from tallyhouse.sources.workspace import materialize

# Duplicate class, whether its surplus rows are safe to remove, and the number of examples to show.
DUPLICATE_CLASSES = (
    ("identical", 1, 3),
    ("city_variations", 1, 5),
    ("different_locations", 0, 5),
)
_CLASS_SCHEMA = "duplicate_class string, safe_to_remove int, examples int"


def _copies(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return distinct rows with their count in `_copies`, treating NaN and infinities as null."""
    group_cols = [
        finite_or_null(name).alias(name) if dtype == "double" else name
        for name, dtype in df.dtypes
    ]
    return df.groupBy(*group_cols).agg(F.count("*").alias("_copies"), *extra_aggs)


def duplicate_profile(
    df: DataFrame,
    keys: Sequence[str],
    ratio_threshold: int = 10,
    conflict_threshold: int = 1000,
) -> DataFrame:
    """Return a one-row summary of exact duplicates and key conflicts with a recommended action.

    Recommends deduplicating if there are more than `ratio_threshold` exact duplicates per conflict.
    Otherwise, recommends cleaning the conflicts if there are fewer than `conflict_threshold`, and
    changing the key if not.
    """
    key_counts = (
        _copies(df)
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("_rows"), F.count("*").alias("_variants"))
    )
    totals = key_counts.selectExpr(
        "coalesce(sum(_rows), 0) AS total_rows",
        "coalesce(sum(_variants), 0) AS distinct_rows",
        "count(*) AS distinct_keys",
    )
    return totals.selectExpr(
        "*",
        "total_rows - distinct_rows AS exact_duplicates",
        "total_rows - distinct_keys AS key_duplicates",
        "distinct_rows - distinct_keys AS conflicts",
        "try_divide(100D * exact_duplicates, total_rows) AS exact_pct",
        "try_divide(100D * key_duplicates, total_rows) AS key_pct",
        f"""CASE WHEN exact_duplicates > {ratio_threshold} * conflicts THEN 'drop_duplicates'
                 WHEN conflicts < {conflict_threshold} THEN 'clean_conflicts'
                 ELSE 'change_key' END AS advice""",
    )


def key_conflict_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows that have a duplicate key but no exact duplicate, with their original values.

    Null, NaN and infinities compare as equal.
    """
    raw_aliases = {
        name: f"_given_{name}" for name, dtype in df.dtypes if dtype == "double"
    }
    variants = materialize(
        _copies(df, *(F.max(name).alias(alias) for name, alias in raw_aliases.items()))
    )
    conflicting_keys = (
        variants.groupBy(*keys)
        .agg(F.expr("count(*) > 1 AND min(_copies) = 1 AS _contested"))
        .filter("_contested")
    )
    conflicts = join_aggregate(
        variants.filter("_copies = 1"), conflicting_keys, keys, "left_semi"
    )
    return conflicts.select(
        *(F.col(raw_aliases.get(name, name)).alias(name) for name in df.columns)
    )


def _row_count() -> Column:
    return F.sum("_copies").alias("row_count")


def _variants(
    df: DataFrame, keys: Sequence[str], name_col: str, region_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct rows with no null key columns, and statistics for each duplicate key.

    Both use hash aggregation. String aggregates force a sort, so they are deferred until the data
    has been reduced.
    """
    variants = _copies(df.select(*keys, name_col, region_col)).dropna(subset=list(keys))
    key_stats = variants.groupBy(*keys).agg(
        _row_count(),
        F.count("*").alias("_variants"),
        F.expr(f"every({name_col} IS NOT NULL AND {region_col} IS NOT NULL) AS _named"),
    )
    return variants, key_stats.filter("row_count > 1")


def _duplicate_class(
    same_name: Column, same_normalized_name: Column, same_region: Column
) -> Column:
    return (
        F.when(same_region & same_name, "identical")
        .when(same_region & same_normalized_name, "city_variations")
        .otherwise("different_locations")
        .alias("duplicate_class")
    )


def classify_duplicates(
    df: DataFrame, keys: Sequence[str], name_col: str, region_col: str
) -> DataFrame:
    """Return `row_count` and `duplicate_class` for each duplicate key, skipping keys with nulls.

    A group is "identical" if it has one name and one region, "city_variations" if it differs only
    in the case and accents of its names, and "different_locations" otherwise. Comparing min with
    max uses constant memory per group, regardless of cardinality.
    """
    variants, duplicate_keys = _variants(df, keys, name_col, region_col)
    is_complete = F.col("_named")
    single_variant = duplicate_keys.filter("_variants = 1")
    multi_variant = join_aggregate(
        variants, duplicate_keys.filter("_variants > 1"), keys
    )
    single_value_checks = [
        F.min(column) == F.max(column)
        for column in (name_col, fold_text(name_col), region_col)
    ]
    classified = multi_variant.groupBy(*keys).agg(
        _row_count(), _duplicate_class(*single_value_checks)
    )
    return classified.union(
        single_variant.select(
            *keys, "row_count", _duplicate_class(is_complete, is_complete, is_complete)
        )
    )


def describe_duplicates(
    df: DataFrame, keys: Sequence[str], name_col: str, region_col: str
) -> DataFrame:
    """Classify groups like `classify_duplicates` and list their distinct `names` and `regions`."""
    groups = (
        join_aggregate(*_variants(df, keys, name_col, region_col), keys)
        .groupBy(*keys)
        .agg(
            _row_count(),
            F.sort_array(F.collect_set(name_col)).alias("names"),
            F.sort_array(F.collect_set(region_col)).alias("regions"),
        )
    )
    normalized_names = F.array_distinct(F.transform("names", fold_text))
    single_value_checks = [
        F.size(values) == 1 for values in ("names", normalized_names, "regions")
    ]
    return groups.select("*", _duplicate_class(*single_value_checks))


def duplicate_class_summary(classified: DataFrame) -> DataFrame:
    """Return the group count, surplus row count and percentage, and `safe_to_remove` per class."""
    totals = classified.groupBy("duplicate_class").agg(
        F.count("*").alias("group_count"),
        F.sum(F.col("row_count") - 1).alias("surplus_rows"),
    )
    total_surplus = totals.select(F.sum("surplus_rows")).scalar()
    return (
        literal_table(classified.sparkSession, DUPLICATE_CLASSES, _CLASS_SCHEMA)
        .join(F.broadcast(totals), "duplicate_class", "left")
        .fillna(0)
        .withColumn("surplus_pct", percentage("surplus_rows", total_surplus))
        .select(
            "duplicate_class",
            "group_count",
            "surplus_rows",
            "surplus_pct",
            "safe_to_remove",
        )
    )


def duplicate_examples(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first groups of each class in key order, up to its `DUPLICATE_CLASSES` limit."""
    classes = literal_table(classified.sparkSession, DUPLICATE_CLASSES, _CLASS_SCHEMA)
    max_examples = max(limit for _, _, limit in DUPLICATE_CLASSES)
    return (
        top_rows(classified, keys, max_examples, by=["duplicate_class"])
        .join(F.broadcast(classes), "duplicate_class")
        .filter("place <= examples")
        .select(*classified.columns, "place")
    )
