"""Exact quantiles for groups of any size.

Spark's exact `percentile` holds a group's values in one task. This module instead uses *brackets*:
value ranges that contain a target rank, stored with the count of the group's values below them.
A log-scale histogram gives the initial brackets. Any bracket too large to sort is repeatedly split
into bins, keeping only those that contain a target rank; each pass shrinks it about a thousandfold.
Only counts are shuffled until the final step, which sorts the remaining small brackets.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite_or_null
from tallyhouse.operators.combining import broadcast_if_small, join_aggregate, union_all
from tallyhouse.sources.workspace import materialize_table

SORT_LIMIT = 100_000
BINS = 1024

_BRACKET = ("low", "high", "below", "size", "value_count")


def _position(fraction: float) -> str:
    """Return SQL for the zero-based, usually fractional, rank of a quantile."""
    return f"({fraction!r}D * (value_count - 1))"


def _contains_rank(rank: str) -> str:
    return f"{rank} BETWEEN below AND below + size - 1"


def _ranks(fractions: Collection[float]) -> list[str]:
    return [
        f"{round_fn}{_position(p)}" for p in fractions for round_fn in ("floor", "ceil")
    ]


def _join_to_brackets(
    values: DataFrame, brackets: DataFrame, by: Sequence[str]
) -> DataFrame:
    return join_aggregate(
        values, brackets, by, also=F.expr("_value BETWEEN low AND high")
    )


def _histogram(values: DataFrame, keys: Sequence[str], bin_number: Column) -> DataFrame:
    bins = values.groupBy(*keys, bin_number.alias("_bin")).agg(
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
        F.count("_value").alias("size"),
    )
    return bins.filter("size > 0")


def _select_target_bins(
    bins: DataFrame, by: Sequence[str], fractions: Collection[float]
) -> DataFrame:
    """Return bins containing a target rank as brackets. The input `below` is the parent bracket's."""
    running_count = F.sum("size").over(Window.partitionBy(*by, "below").orderBy("_bin"))
    ranked_bins = bins.withColumn(
        "below", F.col("below") + running_count - F.col("size")
    )
    return ranked_bins.filter(
        " OR ".join(map(_contains_rank, _ranks(fractions)))
    ).select(*by, *_BRACKET)


def _logarithmic_bins(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build bins about 0.1% wide. They need no precomputed bounds, and outliers don't widen them."""
    bins = _histogram(
        values, by, F.floor(F.sign("_value") * F.log1p(F.abs("_value")) * BINS)
    )
    total = F.sum("size").over(Window.partitionBy(*by))
    return bins.withColumns({"value_count": total, "below": F.lit(0)})


def _equal_width_bins(bracketed_values: DataFrame, by: Sequence[str]) -> DataFrame:
    # Halving avoids overflow. The maximum gets its own bin, so every pass makes progress.
    normalized_sql = "try_divide(_value / 2 - low / 2, high / 2 - low / 2)"
    bin_number = F.expr(
        f"IF(_value = high, {BINS + 1}, floor({normalized_sql} * {BINS}))"
    )
    return _histogram(bracketed_values, [*by, "value_count", "below"], bin_number)


def _interpolate_quantile(fraction: float) -> Column:
    """Return an aggregate expression that interpolates a quantile from a group's sorted brackets."""
    lower, upper = (
        f"max(IF({_contains_rank(rank)}, coalesce(get(sorted, int({rank} - below)), low), NULL))"
        for rank in _ranks([fraction])
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * max({_position(fraction)} % 1)")


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return `value_count` and the named, interpolated quantiles for each group that has values.

    NaN and infinities are treated as null. No task sorts more than `sort_limit` values of a group.
    The histogram passes run eagerly and each scans `df`, so materialize expensive inputs first.
    """
    values = df.select(
        *by, finite_or_null(F.col(value_col).cast("double")).alias("_value")
    )
    fractions = quantiles.values()
    too_large = F.expr(f"size > {sort_limit} AND low < high")
    bracket_metrics = {"too_large": F.count_if(too_large)}
    current = materialize_table(
        _select_target_bins(_logarithmic_bins(values, by), by, fractions),
        **bracket_metrics,
    )
    while current.measures["too_large"]:
        previous = current
        large_brackets = broadcast_if_small(
            previous.table.filter(too_large), previous.measures["too_large"]
        )
        refined = _select_target_bins(
            _equal_width_bins(_join_to_brackets(values, large_brackets, by), by),
            by,
            fractions,
        )
        current = materialize_table(
            previous.table.filter(~too_large).unionByName(refined), **bracket_metrics
        )
        previous.release()

    brackets = current.table
    brackets_to_sort = broadcast_if_small(brackets.filter("low < high"), current.rows)
    sorted_brackets = (
        _join_to_brackets(values, brackets_to_sort, by)
        .groupBy(*_BRACKET, *by)
        .agg(F.sort_array(F.collect_list("_value")).alias("sorted"))
    )
    return (
        union_all([sorted_brackets, brackets.filter("low = high")])
        .groupBy(*by, "value_count")
        .agg(
            *(
                _interpolate_quantile(fraction).alias(name)
                for name, fraction in quantiles.items()
            )
        )
    )
