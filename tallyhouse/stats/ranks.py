"""Tests and summaries based on ranks and order statistics.

These operate on a frequency table: rows are counted per distinct value before the shuffle, and only
the aggregated rows are sorted, within range buckets. Discrete values such as scores and day counts
reduce to a few rows regardless of input size, and continuous values are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import normal_upper_tail
from tallyhouse.operators.combining import join_aggregate
from tallyhouse.operators.ranking import with_count_below
from tallyhouse.stats import denoised
from tallyhouse.stats.exact_ranks import with_exact_p_value
from tallyhouse.stats.means import anova_from_moments


def build_frequency_table(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return the `frequency` and count of smaller values (`below`) per group and distinct `value`.

    Each row also includes its group's size `n` and `mean`.
    """
    # Drop nulls after aggregating: filtering first would make Spark compute every value twice.
    counts_df = (
        df.groupBy(*by, F.col(value).cast("double").alias("value"))
        .agg(F.count(value).alias("frequency"))
        .filter("frequency > 0")
    )
    totals = {"n": F.col("frequency"), "total": F.expr("value * frequency")}
    ranked_df = with_count_below(counts_df, by, "value", "frequency", **totals)
    return ranked_df.withColumn("mean", F.expr("total / n")).drop("total")


def _quantile(probability: float) -> Column:
    """Aggregate a frequency table to a linearly interpolated quantile. Grouping must include `n`."""
    position = f"({probability!r}D * (n - 1))"
    lower, upper = (
        F.expr(f"max(IF(below <= {round_func}{position}, value, NULL))")
        for round_func in ("floor", "ceil")
    )
    return lower + (upper - lower) * F.expr(f"{position} % 1")


def segment_box_stats(
    df: DataFrame, value: str, by: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Compute box plot statistics per group.

    Whiskers end at the furthest values within `iqr_factor` interquartile ranges of the box. Values
    beyond them are counted as outliers.
    """
    freq_df = build_frequency_table(df, value, by)
    group_keys = [*by, "n"]
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = freq_df.groupBy(*group_keys).agg(
        *(_quantile(p).alias(name) for name, p in quartiles.items())
    )
    is_inlier = f"value BETWEEN q1 - {iqr_factor}D * (q3 - q1) AND q3 + {iqr_factor}D * (q3 - q1)"
    return (
        join_aggregate(freq_df, quartiles_df, group_keys)
        .groupBy(*group_keys, *quartiles)
        .agg(
            F.expr("sum(value * frequency) / n AS mean"),
            F.expr(f"least(min(value) FILTER (WHERE {is_inlier}), q1) AS whisker_low"),
            F.expr(
                f"greatest(max(value) FILTER (WHERE {is_inlier}), q3) AS whisker_high"
            ),
            F.expr(f"sum(IF({is_inlier}, 0, frequency)) AS outlier_count"),
        )
    )


def levene(
    df: DataFrame, value: str, group_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Levene's test for equal variances on absolute deviations from exact group medians."""
    freq_df = build_frequency_table(
        df.dropna(subset=group_col), value, [*by, group_col]
    )
    return levene_from_frequencies(freq_df, group_col, by)


def levene_from_frequencies(
    freq_df: DataFrame, group_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Levene's test on a frequency table grouped by the `by` columns and `group_col`."""
    group_keys = [*by, group_col, "n"]
    # Absolute deviations from the median sum to the upper half's total minus the lower half's.
    lower_half_count = "least(greatest(n DIV 2 - below, 0), frequency)"
    upper_half_count = (
        "least(greatest(below + frequency - (n + 1) DIV 2, 0), frequency)"
    )
    group_stats_df = freq_df.groupBy(*group_keys).agg(
        _quantile(0.5).alias("median"),
        F.expr(
            f"sum((value - mean) * ({upper_half_count} - {lower_half_count})) / n AS mean"
        ),
    )
    moments_df = (
        join_aggregate(freq_df.drop("mean"), group_stats_df, group_keys)
        .groupBy(*group_keys, "mean")
        .agg(F.expr("sum(frequency * pow(abs(value - median) - mean, 2)) AS squares"))
    )
    return anova_from_moments(moments_df, by).selectExpr(
        *by, "f_stat AS levene_stat", "p_value AS levene_p"
    )


def mann_whitney(
    df: DataFrame,
    value: str,
    flag_col: str,
    by: Sequence[str] = (),
    *,
    exact: bool = False,
) -> DataFrame:
    """Run the Mann-Whitney U test on rows with `flag_col` 1 versus 0.

    `u_stat` is U for sample 1, with ties counted as half. The two-sided `p_value` uses the normal
    approximation with tie and continuity corrections. With `exact`, the p-value is exact when a
    sample has at most eight values and there are no ties, and `method` reports which was used.
    """
    counts_df = (
        df.groupBy(*by, F.col(value).cast("double").alias("value"))
        .agg(
            *(
                F.expr(f"count({value}) FILTER (WHERE {flag_col} = {s}) AS count{s}")
                for s in (1, 0)
            )
        )
        .filter("count1 + count0 > 0")
    )
    sums_df = (
        with_count_below(counts_df, by, "value", "count0")
        .withColumn("beaten", F.col("below") + F.col("count0") / 2)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(count1), 0) AS n1"),
            F.expr("coalesce(sum(count0), 0) AS n0"),
            F.expr(
                "IF(sum(count1) > 0 AND sum(count0) > 0, sum(count1 * beaten), NULL) AS u_stat"
            ),
            F.expr("IF(count(*) > 1, sum(pow(count1 + count0, 3)), NULL) AS tie_cubes"),
            F.expr("max(count1 + count0) = 1 AS untied"),
        )
    )
    z_scores_df = sums_df.selectExpr(
        "*",
        "double(n1 + n0) AS n",
        "double(n1) * n0 AS pairs",
        "try_divide(pairs * (pow(n, 3) - tie_cubes), 12 * n * (n - 1)) AS variance",
        "try_divide(greatest(abs(u_stat - pairs / 2) - 0.5D, 0), sqrt(variance)) AS z",
    )
    output_cols = (*by, "n1", "n0", "u_stat")
    tests_df = z_scores_df.select(
        *output_cols, "untied", (2 * normal_upper_tail("z")).alias("p_value")
    )
    if not exact:
        return tests_df.select(*output_cols, denoised("p_value").alias("p_value"))
    exact_p = F.when(F.col("untied"), F.col("exact_p"))
    return with_exact_p_value(tests_df).select(
        *output_cols,
        F.when(exact_p.isNull(), "normal").otherwise("exact").alias("method"),
        denoised(F.coalesce(exact_p, "p_value")).alias("p_value"),
    )
