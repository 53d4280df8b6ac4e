"""Arithmetic helpers for monetary amounts and counts.

Amounts are stored as integer cents so that totals do not depend on summation order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BASIS_POINTS = 10_000


def to_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, passing other values through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert a monetary amount to integer cents."""
    return F.round(to_column(amount) * 100).cast("long")


def to_wide_decimal(value: Column | str) -> Column:
    """Cast to ``decimal(38,0)`` to avoid overflow when multiplying totals."""
    return to_column(value).cast("decimal(38,0)")


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division without losing precision on large operands."""
    return F.call_function("div", to_column(dividend), F.lit(divisor))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def growth_rate(current: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous`` to ``current``; null if ``previous`` is zero."""
    return safe_divide(to_column(current) - to_column(previous), previous)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(to_column(value), F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning zero if none match."""
    return null_to_zero(F.sum(F.when(condition, to_column(value))))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column name."""
    return [F.sum(name).alias(name) for name in columns]
