"""Expression helpers for per-row array computations."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it at every reference, even per element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(numbers: Column, sql_type: str = "bigint") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast(sql_type), lambda acc, x: acc + x)
