"""Numeric expressions with consistent handling of nulls, monetary amounts and division by zero."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

MONEY = "decimal(18,2)"

_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_INTEGER_PATTERN = r"^\s*([+-]?\d+)(\.0*)?\s*\z"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return F.when(F.abs(value) <= sys.float_info.max, value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number in decimal or scientific notation.

    Returns null for any other text, including numbers with a decimal comma.
    """
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an integer such as `4` or `4.0`. Avoids casting through double to keep it exact."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(data_type)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is null or zero."""
    return F.try_divide(as_column(part) * 100.0, total)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null.

    Returns null if either column is constant, a case in which `corr` fails.
    """
    x, y = as_column(x), as_column(y)
    stddev_product = F.stddev_pop(F.when(y.isNotNull(), x)) * F.stddev_pop(
        F.when(x.isNotNull(), y)
    )
    return F.try_divide(F.covar_pop(x, y), stddev_product)


def snap_to_zero(value: ColumnOrName, tolerance: float) -> Column:
    """Set values within `tolerance` of zero to zero, removing floating-point noise."""
    value = as_column(value)
    return F.when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def as_decimal(amount: ColumnOrName, data_type: str) -> Column:
    """Cast an amount to a decimal type. Missing values become null; overflow fails the job."""
    amount = as_column(amount)
    overflow_error = F.raise_error(
        F.concat(F.lit(f"Too large for {data_type}: "), amount.cast("string"))
    )
    return F.coalesce(
        amount.try_cast(data_type),
        F.when(finite_or_null(amount).isNotNull(), overflow_error),
    )


def money(amount: ColumnOrName) -> Column:
    """Round an amount to cents, or 0 if missing. Decimals keep sums independent of row order."""
    return F.coalesce(as_decimal(amount, MONEY), F.lit(0).cast(MONEY))


def sum_money(amount: ColumnOrName) -> Column:
    """Round each amount to cents and return the exact sum."""
    return F.sum(money(amount)).cast(MONEY)
