"""Brute-force reference implementations for the Spark statistics and connected components."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Sequence
from statistics import NormalDist, fmean, median, stdev

import numpy as np

Sample = Sequence[float]


def group_by_key(pairs: Iterable[tuple[Hashable, object]]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def fold(text: str) -> str:
    return "".join(filter(str.isascii, unicodedata.normalize("NFD", text.lower())))


def components(cliques: Iterable[Iterable[Hashable]]) -> set[frozenset]:
    """Compute connected components by merging overlapping sets of nodes."""
    merged: set[frozenset] = set()
    for clique in map(frozenset, cliques):
        overlapping = {component for component in merged if component & clique}
        merged = merged - overlapping | {clique.union(*overlapping)}
    return merged


def mean(values: Sample) -> float | None:
    return fmean(values) if values else None


def spread(values: Sample) -> float | None:
    return float(stdev(values)) if len(values) > 1 else None


def _sum_of_squares(values: Sample) -> float:
    return float(np.var(values)) * len(values)


def f_survival_function(f: float, between_df: int, within_df: int) -> float:
    """Return P(F > f) by integrating the density after a change of variable that smooths it."""
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def integrate_tail(start: float) -> float:
        half_width = (math.pi / 2 - start) / 2
        angle = start + half_width * (nodes + 1)
        density = np.sin(angle) ** (between_df - 1) * np.cos(angle) ** (within_df - 1)
        return float(half_width * weights @ density)

    return integrate_tail(
        math.atan(math.sqrt(f * between_df / within_df))
    ) / integrate_tail(0)


def verdict(p: float | None) -> str | None:
    return None if p is None else "SIGNIFICANT" if p < 0.05 else "NOT SIGNIFICANT"


def two_sample_t(ones: Sample, zeros: Sample) -> tuple:
    """Return the pooled-variance t statistic, its p-value and Cohen's d."""
    if (
        min(len(ones), len(zeros)) < 2
        or _sum_of_squares(ones) + _sum_of_squares(zeros) == 0
    ):
        return None, None, None
    dof = len(ones) + len(zeros) - 2
    d = (fmean(ones) - fmean(zeros)) / math.sqrt(
        (_sum_of_squares(ones) + _sum_of_squares(zeros)) / dof
    )
    t = d / math.sqrt(1 / len(ones) + 1 / len(zeros))
    return t, f_survival_function(t * t, 1, dof), d


def one_sample_t(values: Sample, expected: float) -> tuple:
    if not spread(values):
        return None, None
    t = (fmean(values) - expected) * math.sqrt(len(values)) / spread(values)
    return t, f_survival_function(t * t, 1, len(values) - 1)


def anova(samples: Sequence[Sample]) -> tuple:
    all_values = [value for sample in samples for value in sample]
    ss_within = sum(map(_sum_of_squares, samples))
    if len(samples) < 2 or ss_within == 0:
        return None, None
    dof = len(samples) - 1, len(all_values) - len(samples)
    ss_between = sum(
        len(sample) * (fmean(sample) - fmean(all_values)) ** 2 for sample in samples
    )
    f = ss_between / dof[0] / (ss_within / dof[1])
    return f, f_survival_function(f, *dof)


def levene(*samples: Sample) -> tuple:
    return anova(
        [list(abs(np.array(sample) - median(sample))) for sample in samples if sample]
    )


def mann_whitney(ones: Sample, zeros: Sample) -> tuple:
    if not ones or not zeros:
        return None, None
    u = sum((x > y) + (x == y) / 2 for x in ones for y in zeros)
    ties = Counter([*ones, *zeros])
    if len(ties) == 1:
        return u, None
    n, n_pairs = ties.total(), len(ones) * len(zeros)
    variance = (
        n_pairs / 12 * (n + 1 - sum(t**3 - t for t in ties.values()) / (n * (n - 1)))
    )
    return u, min(
        math.erfc((abs(u - n_pairs / 2) - 0.5) / math.sqrt(2 * variance)), 1.0
    )


def shapiro_wilk(values: Sample) -> tuple:
    """Return the W statistic and its p-value, using an explicit vector of Royston's weights."""
    n = len(values)
    if n < 3 or len(set(values)) == 1:
        return None, None
    scores = np.array(
        [NormalDist().inv_cdf((i + 0.625) / (n + 0.25)) for i in range(n)]
    )
    weights = scores / np.linalg.norm(scores)
    corrections = (
        (-2.706056, 4.434685, -2.071190, -0.147981, 0.221157, 0),
        (-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0),
    )
    if n_tail := (n > 3) + (n > 5):
        for i in range(n_tail):
            weights[-1 - i] += np.polyval(corrections[i], n**-0.5)
            weights[i] = -weights[-1 - i]
        inner_weights = weights[n_tail:-n_tail]
        inner_weights *= math.sqrt(
            (1 - 2 * sum(weights[:n_tail] ** 2)) / sum(inner_weights**2)
        )
    w = min(float(np.corrcoef(weights, sorted(values))[0, 1] ** 2), 1.0)
    if n == 3:
        return w, max(6 / math.pi * (math.asin(w**0.5) - math.asin(0.75**0.5)), 0.0)
    if n <= 11:
        y = -math.log(0.459 * n - 2.273 - math.log(1 - w))
        mu = np.polyval((-0.0006714, 0.025054, -0.39978, 0.5440), n)
        log_sigma = np.polyval((-0.0020322, 0.062767, -0.77857, 1.3822), n)
    else:
        y = math.log(1 - w)
        mu = np.polyval((0.0038915, -0.083751, -0.31082, -1.5861), math.log(n))
        log_sigma = np.polyval((0.0030302, -0.082676, -0.4803), math.log(n))
    return w, 1 - NormalDist(mu, math.exp(log_sigma)).cdf(y)
