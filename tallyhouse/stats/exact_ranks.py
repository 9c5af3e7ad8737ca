"""Exact distribution of the Mann-Whitney U statistic when one sample is small and there are no ties.

For sample sizes m and n, the number of rankings with statistic u is the coefficient of q^u in the
product of (1 - q^(n + i)) / (1 - q^i) for i from 1 to m. Expanding the numerators gives a few
signed terms. The denominators count integer partitions into parts of at most m, and that count is a
polynomial on each residue class modulo lcm(1..m). Two fixed lookup tables therefore cover any n.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.tables import literal_table

MAX_SMALL_SAMPLE = 8

_SMALL_SAMPLE_SIZES = range(1, MAX_SMALL_SAMPLE + 1)


def _period(m: int) -> int:
    return math.lcm(*range(1, m + 1))


def _numerator_terms() -> Iterator[tuple[int, ...]]:
    """Yield the numerator terms `weight` * q^(`factors` * n + `shift`) for each m."""
    for m in _SMALL_SAMPLE_SIZES:
        for factors in range(m + 1):
            for shift, count in Counter(
                map(sum, combinations(range(1, m + 1), factors))
            ).items():
                yield m, _period(m), factors, shift, (-1) ** factors * count


def _partition_polynomials() -> Iterator[tuple[int, int, list[float]]]:
    """Yield forward differences of cumulative integer partition counts for each m and residue."""
    for m in _SMALL_SAMPLE_SIZES:
        counts = [1] * (_period(m) * (m + 1))
        for part in range(1, m + 1):
            for x in range(part, len(counts)):
                counts[x] += counts[x - part]
        for residue in range(_period(m)):
            values, differences = counts[residue :: _period(m)], []
            while values:
                differences.append(float(values[0]))
                values = [curr - prev for prev, curr in pairwise(values)]
            yield m, residue, differences


def with_exact_p_value(tests_df: DataFrame) -> DataFrame:
    """Add `exact_p` to distinct rows of `n1`, `n0` and `u_stat`; null unless a sample is small."""
    spark = tests_df.sparkSession
    terms_df = literal_table(
        spark,
        _numerator_terms(),
        "_m int, _period int, _factors int, _shift int, _weight int",
    )
    polynomials_df = literal_table(
        spark,
        _partition_polynomials(),
        "_m int, _residue long, _differences array<double>",
    )
    min_u_sql = "bigint(least(u_stat, double(n1) * n0 - u_stat))"
    partition_count_sql = """aggregate(sequence(_m, 0), 0D,
        (higher, k) -> _differences[k] + higher * (_x DIV _period - k) / (k + 1))"""
    ranking_count_sql = (
        "aggregate(sequence(1, _m), 1D, (ways, i) -> ways * (greatest(n1, n0) + i) / i)"
    )
    return (
        tests_df.join(F.broadcast(terms_df), F.expr("_m = least(n1, n0)"), "left")
        .withColumn("_x", F.expr(f"{min_u_sql} - _factors * greatest(n1, n0) - _shift"))
        .withColumn("_residue", F.expr("IF(_x >= 0, _x % _period, NULL)"))
        .join(F.broadcast(polynomials_df), ["_m", "_residue"], "left")
        .groupBy(*tests_df.columns)
        .agg(
            F.expr(
                f"2 * sum(_weight * {partition_count_sql}) / max({ranking_count_sql}) AS exact_p"
            )
        )
        .withColumn("exact_p", F.expr("IF(exact_p > 1, 1, exact_p)"))
    )
