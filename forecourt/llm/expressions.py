"""Helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation in Spark lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def powers_of_two(size: Column) -> Column:
    """Return an array of the powers of two from 1 up to ``size``."""
    exponents = sequence(lit(0), floor(log2(greatest(size, lit(1)) + 0.5)))
    return transform(exponents, lambda exponent: F.pow(2.0, exponent).cast("int"))


def running_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in O(log n) passes. Bind ``values`` with :func:`let` first."""

    def add_shifted(acc: Column, offset: Column) -> Column:
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - offset), lit(0)))

    return aggregate(powers_of_two(F.size(values)), values, add_shifted)
