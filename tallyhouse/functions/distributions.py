"""Tail probabilities and quantiles for the statistical tests.

Spark SQL has no special functions. Tail probabilities are computed once per tested group, so they
use `try_reflect` to call the Apache Commons Math library bundled with Spark. `try_reflect` is not
allowed inside an aggregate, so project them in a separate `select`. The normal quantile is computed
once per observation, so it uses plain arithmetic that Spark can compile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

_COMMONS_MATH_SPECIAL_PACKAGE = "org.apache.commons.math3.special"

# Numerator and denominator coefficients, constant term first, of the three rational
# approximations in Wichura (1988), "Algorithm AS 241", Applied Statistics 37.
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666,
        133.14166789178438,
        1971.5909503065514,
        13731.693765509461,
        45921.953931549871,
        67265.770927008701,
        33430.575583588128,
        2509.0809287301227,
    ),
    (
        1.0,
        42.313330701600911,
        687.18700749205791,
        5394.1960214247511,
        21213.794301586596,
        39307.895800092711,
        28729.085735721943,
        5226.4952788528546,
    ),
)
_NEAR_TAIL_COEFFICIENTS = (
    (
        1.4234371107496836,
        4.6303378461565453,
        5.7694972214606914,
        3.6478483247632046,
        1.2704582524523684,
        0.24178072517745061,
        2.2723844989269185e-2,
        7.7454501427834141e-4,
    ),
    (
        1.0,
        2.0531916266377588,
        1.6763848301838038,
        0.68976733498510000,
        0.14810397642748007,
        1.5198666563616457e-2,
        5.4759380849953449e-4,
        1.0507500716444168e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011038,
        5.4637849111641144,
        1.7848265399172913,
        0.29656057182850489,
        2.6532189526576123e-2,
        1.2426609473880784e-3,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588794,
        0.13692988092273581,
        1.4875361290850615e-2,
        7.8686913114561326e-4,
        1.8463183175100547e-5,
        1.4215117583164459e-7,
        2.0442631033899398e-15,
    ),
)


def polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    """Build Horner-form SQL for a polynomial in `x`. Coefficients start with the constant term."""
    constant, *higher_order = coefficients
    if not higher_order:
        return f"{constant!r}D"
    return f"({constant!r}D + ({x}) * {polynomial_sql(higher_order, x)})"


def with_normal_quantile(df: DataFrame, name: str, probability: Column) -> DataFrame:
    """Add a column with the standard normal quantile of `probability`, accurate to about 15 digits.

    Uses intermediate columns because a single expression is too large for the JVM to compile.
    """
    central_sql, near_tail_sql, far_tail_sql = (
        f"{polynomial_sql(numerator, '_x')} / {polynomial_sql(denominator, '_x')}"
        for numerator, denominator in (
            _CENTRAL_COEFFICIENTS,
            _NEAR_TAIL_COEFFICIENTS,
            _FAR_TAIL_COEFFICIENTS,
        )
    )
    intermediate_df = df.withColumn("_p", probability).selectExpr(
        "*",
        "_p - 0.5D AS _offset",
        "abs(_offset) <= 0.425D AS _is_central",
        "sqrt(-ln(least(_p, 1 - _p))) AS _depth",
        "IF(_is_central, 0.180625D - _offset * _offset, _depth - IF(_depth <= 5, 1.6D, 5)) AS _x",
    )
    tail_sql = f"sign(_offset) * IF(_depth <= 5, {near_tail_sql}, {far_tail_sql})"
    quantile = F.expr(f"IF(_is_central, _offset * {central_sql}, {tail_sql})")
    return intermediate_df.select(*df.columns, quantile.alias(name))


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    qualified_name = F.lit(f"{_COMMONS_MATH_SPECIAL_PACKAGE}.{class_name}")
    double_args = [arg.cast("double") for arg in args]
    result = F.try_reflect(qualified_name, F.lit(method), *double_args).cast("double")
    return F.when(double_args[0].isNotNull(), result)


def normal_upper_tail(z: ColumnOrName) -> Column:
    """Return P(Z > z) for a standard normal Z."""
    return _call_special_function("Erf", "erfc", as_column(z) / math.sqrt(2)) / 2


def f_upper_tail(
    f: ColumnOrName, between_dof: ColumnOrName, within_dof: ColumnOrName
) -> Column:
    """Return P(F > f) for an F-distribution with the given degrees of freedom."""
    f = as_column(f)
    d1 = as_column(between_dof)
    d2 = as_column(within_dof)
    total = d2 + d1 * f
    # For small f, the usual beta argument is close to 1 and loses precision, so use its complement.
    lower = _call_special_function(
        "Beta", "regularizedBeta", F.try_divide(d1 * f, total), d1 / 2, d2 / 2
    )
    upper = _call_special_function(
        "Beta", "regularizedBeta", F.try_divide(d2, total), d2 / 2, d1 / 2
    )
    return F.when(f < 1, 1 - lower).otherwise(upper)


def t_two_sided_p_value(t: ColumnOrName, degrees_of_freedom: ColumnOrName) -> Column:
    """Return P(|T| > |t|) for Student's t-distribution."""
    return f_upper_tail(as_column(t) ** 2, F.lit(1), degrees_of_freedom)
