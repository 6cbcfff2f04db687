"""Sums and ratios with defined results for empty inputs and zero denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_divide,
    when,
)


def total(column: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def to_decimal(column: str) -> Column:
    """Cast a 64-bit integer column to decimal so that sums and products stay exact."""
    return col(column).cast("decimal(20,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the truncated quotient, or null if the divisor is 0."""
    return call_function("div", dividend, nullif(divisor, lit(0)))


def divide_if_positive(dividend: Column, divisor: Column) -> Column:
    """Return `dividend / divisor`, or null if the divisor is not positive."""
    return when(divisor > 0, dividend / divisor)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is null or 0."""
    return try_divide((current - previous) * 100.0, previous)
