"""Numeric expressions that return null instead of raising on out-of-domain input."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, log, sqrt, when


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return when(F.abs(number) < float("inf"), number)


def shifted_log(value: Column, offset: float | Column = 1.0) -> Column:
    """Return ln(offset + value), or null if the sum is not positive."""
    return log(value.cast("double") + offset)


def square_root(value: Column) -> Column:
    """Return the square root, or null for a negative value."""
    return when(value >= 0, sqrt(value))


def floor_price(price: Column, step: int = 1000) -> Column:
    """Round the price down to a multiple of ``step``."""
    remainder = price % step
    return price - remainder - when(remainder < 0, step).otherwise(0)


def round_price(price: Column) -> Column:
    """Round the price to the nearest 10,000 using half-even rounding."""
    return bround(price, -4)


def sum_columns(*columns: Column) -> Column:
    """Return the row-wise sum of the columns, or null if any is null."""
    return reduce(add, columns)


def average_columns(*columns: Column) -> Column:
    """Return the row-wise arithmetic mean of the columns, or null if any is null."""
    return sum_columns(*columns) / len(columns)
