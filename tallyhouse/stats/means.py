"""Tests of means, using only counts, means and variances, which support map-side aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.distributions import f_upper_tail, t_two_sided_p_value
from tallyhouse.functions.numbers import percentage
from tallyhouse.operators.combining import aggregate_into_rows
from tallyhouse.stats import denoised, significance_verdict

# Thresholds on the absolute value of Cohen's d for large and medium effects.
LARGE_EFFECT, MEDIUM_EFFECT = 0.8, 0.5


def _sample_moments(value: str, in_sample_1: str, in_sample_0: str) -> list[Column]:
    """Build aggregates `n1`, `n0`, `mean1`, `mean0`, `std1` and `std0` for two SQL predicates."""
    return [
        F.expr(f"{agg_func}({value}) FILTER (WHERE {condition})").alias(
            f"{name}{sample}"
        )
        for name, agg_func in (("n", "count"), ("mean", "avg"), ("std", "stddev_samp"))
        for sample, condition in ((1, in_sample_1), (0, in_sample_0))
    ]


def _with_mean_difference(moments_df: DataFrame) -> DataFrame:
    """Add `mean1 - mean0`, both as a raw difference and as a percentage of `mean0`."""
    difference = F.col("mean1") - F.col("mean0")
    return moments_df.withColumns(
        {"difference": difference, "difference_pct": percentage(difference, "mean0")}
    )


def compare_groups(
    df: DataFrame, value: str, flag_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean and stddev for `flag_col` 1 and 0, and the difference in means."""
    moment_exprs = _sample_moments(value, f"{flag_col} = 1", f"{flag_col} = 0")
    return _with_mean_difference(df.groupBy(*by).agg(*moment_exprs))


def compare_contrasts(
    df: DataFrame, value: str, contrasts: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute `compare_groups` output for each `contrast` (two SQL predicates) in one pass."""
    contrast_aggs = {
        name: _sample_moments(value, *predicates)
        for name, predicates in contrasts.items()
    }
    return _with_mean_difference(aggregate_into_rows(df, "contrast", contrast_aggs))


def _standardized_difference() -> Column:
    """Return Cohen's d; null if a sample has fewer than two values or both have zero variance."""
    pooled_variance_sql = (
        "try_divide((n1 - 1) * std1 * std1 + (n0 - 1) * std0 * std0, n1 + n0 - 2)"
    )
    return F.expr(f"try_divide(mean1 - mean0, sqrt({pooled_variance_sql}))")


def cohens_d(comparison_df: DataFrame) -> DataFrame:
    """Add Cohen's d and its effect size label to the output of `compare_groups`."""
    magnitude = F.abs("cohens_d")
    label = (
        F.when(magnitude > LARGE_EFFECT, "Large")
        .when(magnitude > MEDIUM_EFFECT, "Medium")
        .when(magnitude.isNotNull(), "Small")
    )
    effect_df = comparison_df.withColumn(
        "cohens_d", denoised(_standardized_difference())
    )
    return effect_df.withColumn("effect_size", label)


def pooled_t() -> tuple[Column, Column]:
    """Return Student's t and its degrees of freedom from the `compare_groups` columns."""
    scale = F.expr("sqrt(try_divide(double(n1) * n0, n1 + n0))")
    return _standardized_difference() * scale, F.expr("n1 + n0 - 2")


def one_sample_t(
    n: str, mean: str, std: str, expected: ColumnOrName
) -> tuple[Column, Column]:
    """Return the one-sample t statistic against `expected` and its degrees of freedom."""
    scaled_difference = (F.col(mean) - as_column(expected)) * F.sqrt(n)
    return F.try_divide(scaled_difference, F.col(std)), F.col(n) - 1


def with_t_test(df: DataFrame, t_stat: Column, degrees_of_freedom: Column) -> DataFrame:
    """Add `t_stat`, its two-sided `p_value` and the `verdict`."""
    return (
        df.withColumn("t_stat", denoised(t_stat))
        .withColumn("p_value", t_two_sided_p_value("t_stat", degrees_of_freedom))
        .withColumns(
            {"p_value": denoised("p_value"), "verdict": significance_verdict("p_value")}
        )
    )


def ttest_two_sample(
    df: DataFrame, value: str, flag_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run `compare_groups` and add Student's pooled-variance t-test and the effect size."""
    return with_t_test(cohens_d(compare_groups(df, value, flag_col, by)), *pooled_t())


def ttest_one_sample(
    df: DataFrame, value: str, mu: float = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `mean` and `std`, and run a one-sample t-test against `mu`."""
    moments_df = df.groupBy(*by).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
    )
    return with_t_test(moments_df, *one_sample_t("n", "mean", "std", F.lit(mu)))


def anova_from_moments(moments_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run one-way ANOVA on one row per sample: `n`, `mean` and summed squared deviations `squares`."""
    window = Window.partitionBy(*by)
    grand_mean = F.sum(F.col("n") * F.col("mean")).over(window) / F.sum("n").over(
        window
    )
    sums_df = (
        moments_df.withColumn("grand_mean", grand_mean)
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(n), 0) AS value_count"),
            F.expr("count(*) AS group_count"),
            F.expr("sum(n * pow(mean - grand_mean, 2)) AS between"),
            F.expr("sum(squares) AS within"),
        )
    )
    dof_between = F.expr("group_count - 1")
    dof_within = F.expr("value_count - group_count")
    f_stat = F.try_divide(
        F.try_divide("between", dof_between), F.try_divide("within", dof_within)
    )
    return (
        sums_df.select(
            *by, "value_count", "group_count", denoised(f_stat).alias("f_stat")
        )
        .withColumn("p_value", f_upper_tail("f_stat", dof_between, dof_within))
        .withColumn("p_value", denoised("p_value"))
    )


def anova_oneway(
    df: DataFrame, value: str, group_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a one-way ANOVA F-test for equal group means. With two groups, F equals t squared."""
    moments_df = (
        df.dropna(subset=[value, group_col])
        .groupBy(*by, group_col)
        .agg(
            F.count("*").alias("n"),
            F.avg(value).alias("mean"),
            (F.var_pop(value) * F.count("*")).alias("squares"),
        )
    )
    return anova_from_moments(moments_df, by)
