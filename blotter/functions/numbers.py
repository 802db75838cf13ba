"""Exact arithmetic on counts and coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_wide_decimal(value: Column | str) -> Column:
    """Cast an integer to a 38-digit decimal so that products of row counts cannot overflow."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def quotient(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, divisor)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact for every 64-bit value."""
    return quotient(value, F.lit(divisor)) - (value % divisor < 0).cast("int")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a ``decimal(5,2)`` percentage of ``total``, with exact half-up rounding.

    Floating-point division rounds ties incorrectly: 23 of 160 must give 14.38. Returns null if
    ``total`` is 0.
    """
    basis_points = F.when(total > 0, quotient(part * 20_000 + total, total * 2))
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for a fraction in [0, 1] from its first 36 decimal places."""
    scale = 10**18
    scaled = to_wide_decimal(numerator) * scale
    return F.struct(
        quotient(scaled, denominator),
        quotient(to_wide_decimal(scaled % denominator) * scale, denominator),
    )
