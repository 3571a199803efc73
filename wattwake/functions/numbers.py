"""Numeric helpers for handling null and non-finite values.

Spark orders NaN above every number, so a single NaN would pass `>` checks and become the result of `max`.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning Column arguments unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinity, and null for null. Uses a range check to allow Parquet predicate pushdown."""
    return to_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), to_column(value))


def holds(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def total(value: Column | str) -> Column:
    """Sum the group's values, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def has_multiple_values(value: Column | str) -> Column:
    """Check whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def sample_stddev(value: Column | str) -> Column:
    """Return the group's sample standard deviation, or exactly 0 when all values are equal."""
    return F.when(has_multiple_values(value), F.stddev_samp(value)).otherwise(0.0)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide a non-negative integer without converting it to a double."""
    return F.call_function("div", dividend, F.lit(divisor))
