"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
instead counts each distinct value, derives its rank range from a sliced running sum, and selects
the requested ranks with a regular aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.ordered import (
    group_sum,
    magnitude_slice,
    sum_before,
    with_running_aggregates,
)
from blotter.workspace import materialize


def rank_values(
    df: DataFrame, keys: Sequence[str], value_column: str, weight: Column | int = 1
) -> DataFrame:
    """Return one row per group and distinct non-null value, as input to the aggregates below.

    ``copies`` counts the rows with that value, ``smaller`` the rows with a lower value, and
    ``group_size`` all non-null rows in the group. All counts are weighted by ``weight``.
    """
    counts = materialize(
        df.where(F.col(value_column).isNotNull())
        .groupBy(*keys, F.col(value_column).alias("value"))
        .agg(F.sum(F.lit(weight)).alias("copies"))
    )
    return with_running_aggregates(
        counts,
        keys,
        ["value"],
        magnitude_slice(F.col("value")),
        smaller=sum_before(F.col("copies")),
        group_size=group_sum(F.col("copies")),
    )


def lower_median(where: Column | bool = True) -> Column:
    """Aggregate :func:`rank_values` output to the median, taking the lower of two middle values.

    ``where`` selects one ranked group when several are aggregated together.
    """
    return _value_at_rank(F.when(F.lit(where), F.floor((F.col("group_size") - 1) / 2)))


def quantile(fraction: float) -> Column:
    """Aggregate :func:`rank_values` output to a linearly interpolated quantile."""
    position = (F.col("group_size") - 1) * fraction
    lower = _value_at_rank(F.floor(position))
    upper = _value_at_rank(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _value_at_rank(rank: Column) -> Column:
    return F.max(F.when(F.col("smaller") <= rank, F.col("value")))
