"""Top-k, sampling and ranking operators that avoid sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.operators.combining import join_aggregate

# Approximate width of each ranking band, as a fraction of the magnitude of its values.
BAND_WIDTH = 1 / 1024


def top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows, overall or per group, with a 1-based row number in `place`."""
    candidates = df if by else df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("place", row_number).filter(F.col("place") <= k)


def top_values(
    df: DataFrame, column: str, k: int = 10, *, dropna: bool = True
) -> DataFrame:
    """Return the `k` most frequent values with their `row_count`, breaking ties by smaller value."""
    filtered = df.filter(F.col(column).isNotNull()) if dropna else df
    counts = filtered.groupBy(column).agg(F.count("*").alias("row_count"))
    return top_rows(counts, [F.desc("row_count"), column], k)


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate value counts to their non-null mode, breaking ties by smaller value."""
    value, count = as_column(value), as_column(count)
    sort_key = F.struct((-count).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull() & (count > 0), sort_key))["value"]


def head_tail(df: DataFrame, order_by: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first and last `n` rows, labelled by `side`, with `place` counted from that end."""
    first = top_rows(df, order_by, n).withColumn("side", F.lit("first"))
    last = top_rows(df, [F.desc(name) for name in order_by], n).withColumn(
        "side", F.lit("last")
    )
    return first.unionByName(last).select("side", "place", *df.columns)


def sample_rows(df: DataFrame, key: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Sample exactly `n` rows uniformly without replacement.

    Rows are selected by a seeded hash of the unique `key`, so the sample is independent of the
    physical layout and deterministic across task retries.
    """
    return df.orderBy(F.xxhash64(F.lit(seed).cast("long"), key), key).limit(n)


def with_count_below(
    counts: DataFrame, by: Sequence[str], value: str, count: str, **totals: Column
) -> DataFrame:
    """Add `below`, the sum of `count` over all smaller values in the group.

    Expects one row per group and `value`. Values are sorted only within narrow bands and offset by
    the total of the preceding bands, so a high-cardinality group is spread over many tasks. Each
    expression in `totals` is summed over the whole group and added as a column.
    """
    band = F.signum(value) * F.floor(F.log1p(F.abs(value)) / BAND_WIDTH)
    banded = counts.withColumn("_band", band)
    sum_exprs = (
        F.sum(measure).alias(name) for name, measure in {count: count, **totals}.items()
    )
    band_totals = banded.groupBy(*by, "_band").agg(*sum_exprs)

    def sum_preceding(order_col: str, *partition_cols: str) -> Column:
        return F.sum(count).over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col(count)

    group_totals = (
        F.sum(name).over(Window.partitionBy(*by)).alias(name) for name in totals
    )
    band_offsets = band_totals.select(
        *by, "_band", sum_preceding("_band", *by).alias("_carried"), *group_totals
    )
    joined = join_aggregate(banded, band_offsets, [*by, "_band"])
    count_below = F.col("_carried") + sum_preceding(value, *by, "_band")
    return joined.select(*counts.columns, count_below.alias("below"), *totals)


def quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int
) -> dict[str, Column]:
    """Return an exact quantile score expression for each metric.

    The score is 1 + floor(`levels` * the fraction of rows with a strictly smaller value). Runs
    eagerly, collecting only the minimum value for each score to the driver.
    """
    metric_values = df.select(*(metric.alias(name) for name, metric in metrics.items()))
    counts = (
        metric_values.unpivot([], list(metrics), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    score = F.expr(f"int(1 + {levels} * below DIV {max(df.count(), 1)})")
    ranked = with_count_below(counts, ["measure"], "value", "count")
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, level, threshold in sorted(
        ranked.groupBy("measure", score).min("value").collect()
    ):
        scores[name] = F.when(metrics[name] >= threshold, level).otherwise(scores[name])
    return scores
