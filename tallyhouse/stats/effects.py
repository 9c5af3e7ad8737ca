"""Analyses that combine multiple statistical tests into one result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import flag
from tallyhouse.operators.calendar import DECEMBER
from tallyhouse.operators.combining import merge_single_row_frames
from tallyhouse.operators.demand import DAILY_ORDERS, day_month_segments
from tallyhouse.operators.quantiles import SORT_LIMIT
from tallyhouse.sources.workspace import materialize_table
from tallyhouse.stats import assumption_verdict, means
from tallyhouse.stats.normality import shapiro_wilk_from_frequencies
from tallyhouse.stats.ranks import (
    build_frequency_table,
    levene_from_frequencies,
    mann_whitney,
)

# Thresholds on the ratio of a day's mean orders in one month to its mean in other months. Above
# them, the month drives the peak strongly, drives it moderately, or warrants a separate feature.
STRONG_RATIO = 1.5
MODERATE_RATIO = 1.2
OWN_FEATURE_RATIO = 1.3

# SQL predicates that select the two samples of each contrast from `day_month_segments`.
_CONTRASTS = {
    "across_months": ("is_day = 1 AND is_month = 1", "is_day = 1 AND is_month = 0"),
    "within_month": ("is_day = 1 AND is_month = 1", "is_day = 0 AND is_month = 1"),
    "outside_month": ("is_day = 1 AND is_month = 0", "is_day = 0 AND is_month = 0"),
}


def _materialize_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse, coalescing small results to one partition to avoid shuffles."""
    materialized = materialize_table(df)
    return (
        materialized.table.coalesce(1)
        if materialized.rows <= SORT_LIMIT
        else materialized.table
    )


def t_test_with_assumption_checks(
    df: DataFrame, value: str, flag_col: str
) -> DataFrame:
    """Return one row with the t-test of `flag_col` 1 versus 0 and its assumption checks.

    If normality or equal variance is violated, the Mann-Whitney test is also reported.
    """
    samples_df = _materialize_for_reuse(df.select(value, flag_col))
    freq_df = _materialize_for_reuse(
        build_frequency_table(samples_df.dropna(subset=flag_col), value, [flag_col])
    )
    t_test_df = means.ttest_two_sample(samples_df, value, flag_col)
    tests_df = merge_single_row_frames(
        t_test_df,
        shapiro_wilk_from_frequencies(freq_df, by=[flag_col]).selectExpr(
            *(
                f"max(p_value) FILTER (WHERE {flag_col} = {s}) AS shapiro_p{s}"
                for s in (1, 0)
            )
        ),
        levene_from_frequencies(freq_df, flag_col).select("levene_p"),
        mann_whitney(samples_df, value, flag_col).selectExpr(
            "u_stat", "p_value AS mann_whitney_p"
        ),
    )
    normality = F.coalesce(
        assumption_verdict(F.least("shapiro_p1", "shapiro_p0")), F.lit("MET")
    )
    equal_variance = F.coalesce(assumption_verdict("levene_p"), F.lit("MET"))
    any_violated = (normality != "MET") | (equal_variance != "MET")
    return tests_df.select(
        *t_test_df.columns,
        (F.col("t_stat") ** 2).alias("f_stat"),
        "shapiro_p1",
        "shapiro_p0",
        normality.alias("normality"),
        "levene_p",
        equal_variance.alias("equal_variance"),
        *(
            F.when(any_violated, F.col(name)).alias(name)
            for name in ("u_stat", "mann_whitney_p")
        ),
    )


def day_anomaly_study(
    daily_df: DataFrame, day: int = 24, month: int = DECEMBER
) -> DataFrame:
    """Run three t-tests for a day of the month, returning one row per `contrast`.

    "across_months" compares the day in `month` with the same day in other months. "within_month"
    and "outside_month" compare it with the other days, in that month and in the rest of the year.
    If the data has only one such date in `month`, "within_month" falls back to a one-sample test
    of the month's other days against that value, which reverses the sign of t.
    """
    comparison_df = means.compare_contrasts(
        day_month_segments(daily_df, day, month), DAILY_ORDERS, _CONTRASTS
    )
    is_single_date = F.expr("contrast = 'within_month' AND n1 = 1")
    one_sample_exprs = means.one_sample_t("n0", "mean0", "std0", expected="mean1")
    test_exprs = (
        F.when(is_single_date, a).otherwise(b)
        for a, b in zip(one_sample_exprs, means.pooled_t())
    )
    return means.with_t_test(comparison_df, *test_exprs).drop("std1", "std0")


def anomaly_attribution(
    daily_df: DataFrame, day: int = 24, month: int = DECEMBER
) -> DataFrame:
    """Return one row comparing mean orders on `day` in `month` with that day in other months."""
    target_day_df = day_month_segments(daily_df, day, month).filter("is_day = 1")
    month_mean = F.col("mean1")
    other_mean = F.col("mean0")
    driven_by_month = (
        F.when(month_mean > other_mean * STRONG_RATIO, "strongly")
        .when(month_mean > other_mean * MODERATE_RATIO, "moderately")
        .when(F.col("difference").isNotNull(), "not")
    )
    return means.compare_groups(target_day_df, DAILY_ORDERS, "is_month").select(
        month_mean.alias("month_mean"),
        other_mean.alias("other_mean"),
        F.col("difference").alias("premium"),
        F.col("difference_pct").alias("premium_pct"),
        driven_by_month.alias("driven_by_month"),
        flag(month_mean > other_mean * OWN_FEATURE_RATIO).alias("separate_feature"),
    )
