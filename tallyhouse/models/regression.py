"""Single-pass ordinary least squares regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

# Relative eigenvalue threshold below which a correlation matrix is treated as singular.
_SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. All-null and constant features have no coefficient.

    If the features are linearly dependent, `unique` is False and the coefficients are one of many
    equally good solutions.
    """

    intercept: float
    coefficients: dict[str, float]
    r_squared: float | None
    unique: bool


def fit_least_squares(df: DataFrame, label: str, features: Sequence[str]) -> LinearFit:
    """Regress `label` on `features`, each of which must be either all null or never null.

    Spark aggregates the means and covariances, and the normal equations are solved on the driver.
    Unlike MLlib's regression, this takes a single pass and reports whether the system is singular.
    """
    columns = [*features, label]
    upper_indices = np.triu_indices(len(columns))
    moments = df.selectExpr(
        *(f"avg({name})" for name in columns),
        *(f"covar_pop({columns[i]}, {columns[j]})" for i, j in zip(*upper_indices)),
    ).first()
    values = np.nan_to_num(np.array(moments, dtype=float))
    means = values[: len(columns)]
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = values[len(columns) :]

    active_indices = np.flatnonzero(covariance.diagonal()[:-1] > 0)
    stddevs = np.sqrt(covariance.diagonal()[active_indices])
    correlation = covariance[np.ix_(active_indices, active_indices)] / np.outer(
        stddevs, stddevs
    )
    standardized_weights, _, rank, _ = np.linalg.lstsq(
        correlation, covariance[active_indices, -1] / stddevs, _SINGULARITY_TOLERANCE
    )
    weights = standardized_weights / stddevs
    total_variance = float(covariance[-1, -1])
    explained_variance = float(weights @ covariance[active_indices, -1])
    return LinearFit(
        intercept=float(means[-1] - weights @ means[active_indices]),
        coefficients={
            columns[index]: float(weight)
            for index, weight in zip(active_indices, weights)
        },
        r_squared=explained_variance / total_variance if total_variance else None,
        unique=bool(rank == len(active_indices)),
    )
