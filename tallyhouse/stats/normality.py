"""The Shapiro-Wilk test, based on Royston (1995), "Remark AS R94", Applied Statistics 44."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.distributions import (
    normal_upper_tail,
    polynomial_sql,
    with_normal_quantile,
)
from tallyhouse.session import repartition_by_keys
from tallyhouse.stats import denoised
from tallyhouse.stats.ranks import build_frequency_table

MAX_P_VALUE_SAMPLE_SIZE = 5000
RANKS_PER_BLOCK = 100_000

# Polynomial coefficients from the paper, constant term first. The first two polynomials, in
# 1 / sqrt(n), correct the outermost weights. The rest normalise W: in n if n <= 11, else in ln(n).
_LAST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_PENULTIMATE_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)


def _compute_normal_scores(
    freq_df: DataFrame, by: Sequence[str], block: int
) -> DataFrame:
    """Return one row per observation with its `rank`, `centred` value and normal `score`.

    Tied values span a range of ranks. The ranges are split into blocks and repartitioned before
    being exploded, so no sample is sorted and even the largest is distributed across all tasks.
    """
    block_start_sql = (
        f"explode(sequence(below + 1, below + frequency, {block}L)) AS first"
    )
    blocks_df = freq_df.selectExpr("*", "value - mean AS centred", block_start_sql)
    ranks = F.expr(
        f"explode(sequence(first, least(first + {block - 1}, below + frequency)))"
    )
    return (
        repartition_by_keys(blocks_df, *by, "first")
        .select(*by, "n", "centred", ranks.alias("rank"))
        .transform(
            with_normal_quantile, "score", F.expr("(rank - 0.375D) / (n + 0.25D)")
        )
    )


def _with_w_statistic(sums_df: DataFrame) -> DataFrame:
    """Add W, the squared correlation of the ordered values with weights from the normal scores."""
    last_correction = polynomial_sql(_LAST_WEIGHT_COEFFS, "1 / sqrt(n)")
    penultimate_correction = polynomial_sql(_PENULTIMATE_WEIGHT_COEFFS, "1 / sqrt(n)")
    return sums_df.selectExpr(
        "*",
        f"IF(n = 3, sqrt(0.5D), try_divide(score1, score_norm) + {last_correction}) AS weight1",
        f"IF(n > 5, try_divide(score2, score_norm) + {penultimate_correction}, 0) AS weight2",
        "IF(n = 3, 0, try_divide(1 - 2 * weight1 * weight1 - 2 * weight2 * weight2, inner_squares))"
        " AS inner_scale",
        "weight1 * span1 + weight2 * span2 + sqrt(inner_scale) * inner_products AS weighted",
        "IF(n >= 3 AND span1 > 0, least(weighted * weighted / squares, 1), NULL) AS w_stat",
    )


def _with_p_value(stats_df: DataFrame) -> DataFrame:
    small_n_transform = (
        f"-ln({polynomial_sql(_SMALL_N_GAMMA_COEFFS, 'n')} - ln(1 - w_stat))"
    )
    z = F.expr(f"""IF(n <= 11,
               ({small_n_transform} - {polynomial_sql(_SMALL_N_MEAN_COEFFS, "n")})
                   / exp({polynomial_sql(_SMALL_N_LOG_STD_COEFFS, "n")}),
               (ln(1 - w_stat) - {polynomial_sql(_LARGE_N_MEAN_COEFFS, "ln(n)")})
                   / exp({polynomial_sql(_LARGE_N_LOG_STD_COEFFS, "ln(n)")}))""")
    p_value = F.expr(
        f"""CASE WHEN n > {MAX_P_VALUE_SAMPLE_SIZE} OR w_stat IS NULL THEN NULL
                 WHEN w_stat = 1 THEN 1
                 WHEN n = 3 THEN greatest(6 / pi() * asin(sqrt(w_stat)) - 2, 0)
                 ELSE tail END"""
    )
    tail_prob_df = stats_df.withColumn("z", z).withColumn(
        "tail", normal_upper_tail("z")
    )
    return tail_prob_df.withColumn("p_value", denoised(p_value))


def shapiro_wilk(
    df: DataFrame, value: str, by: Sequence[str] = (), block: int = RANKS_PER_BLOCK
) -> DataFrame:
    """Run the Shapiro-Wilk normality test, returning `n`, `w_stat` and `p_value` per group.

    `w_stat` and `p_value` are null for fewer than three values or if all are equal. The p-value is
    also null for more than 5,000 values, where its approximation no longer holds.
    """
    return shapiro_wilk_from_frequencies(
        build_frequency_table(df, value, by), by, block
    )


def shapiro_wilk_from_frequencies(
    freq_df: DataFrame, by: Sequence[str] = (), block: int = RANKS_PER_BLOCK
) -> DataFrame:
    """Run the Shapiro-Wilk test on a precomputed frequency table. See `shapiro_wilk`."""
    is_inner_rank = "least(rank, n + 1 - rank) > IF(n > 5, 2, 1)"
    sums_df = (
        _compute_normal_scores(freq_df, by, block)
        .groupBy(*by, "n")
        .agg(
            F.expr("sum(centred * centred) AS squares"),
            F.expr("sqrt(sum(score * score)) AS score_norm"),
            F.expr(f"sum(IF({is_inner_rank}, score * score, 0)) AS inner_squares"),
            F.expr(f"sum(IF({is_inner_rank}, score * centred, 0)) AS inner_products"),
            F.expr("max(score) AS score1"),
            F.expr("max(IF(rank = n - 1, score, NULL)) AS score2"),
            F.expr("max(centred) - min(centred) AS span1"),
            F.expr(
                "sum(IF(rank = n - 1, centred, 0) - IF(rank = 2, centred, 0)) AS span2"
            ),
        )
    )
    return _with_p_value(_with_w_statistic(sums_df)).select(
        *by, "n", "w_stat", "p_value"
    )
