"""Window functions over ordered groups that are too large for one task.

A standard window sorts each group in a single task. Here, each group is split into consecutive
slices and the window runs within each slice. A second window over one summary row per slice
computes the carry-over from the other slices.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.workspace import materialize

ID_SLICE_BITS = 16


class RunningAggregate(NamedTuple):
    """A window function that can be evaluated slice by slice."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> RunningAggregate:
    """Lag ``value`` by one row (null for the first row). Wrap nullable values in a struct."""
    return RunningAggregate(
        value, lambda v, window: F.lag(v).over(window), F.max_by, F.coalesce
    )


def following(value: Column) -> RunningAggregate:
    """Lead ``value`` by one row (null for the last row). Wrap nullable values in a struct."""
    return RunningAggregate(
        value, lambda v, window: F.lead(v).over(window), F.min_by, F.coalesce
    )


def max_before(value: Column) -> RunningAggregate:
    """Compute the maximum over all preceding rows, or null if they have no non-null value."""
    return RunningAggregate(
        value,
        lambda v, window: F.max(v).over(_preceding_rows(window)),
        lambda v, _: F.max(v),
        F.greatest,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Compute the sum over all preceding rows (0 for the first row)."""
    return RunningAggregate(
        value,
        lambda v, window: F.coalesce(F.sum(v).over(_preceding_rows(window)), F.lit(0)),
        lambda v, _: F.sum(v),
        operator.add,
    )


def group_sum(value: Column) -> RunningAggregate:
    """Compute the sum over the entire group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return RunningAggregate(
        value,
        lambda v, window: F.sum(v).over(window.rowsBetween(*unbounded_frame)),
        lambda v, _: F.sum(v),
        lambda _, group_total: group_total,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column | None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate ``columns``, partitioned by ``keys`` and sorted by ``order``.

    ``order`` must be unique within each group. ``slice_by`` must be non-decreasing in ``order``,
    such as a timestamp truncated to the month, and does not affect the result. Pass None if all
    groups are known to be small. ``df`` is read twice, so materialize it first if it is expensive
    to compute.
    """
    if slice_by is None:
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {name: c.over(c.value, window) for name, c in columns.items()}
        )

    # Wrap the keys in a struct to make the join below null-safe.
    sliced = df.withColumn("_slice", F.struct(*keys, slice_by.alias("_position")))
    slice_window = Window.partitionBy("_slice").orderBy(*order)
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._position"
    )

    summaries = sliced.groupBy("_slice").agg(
        *(
            c.summarize_slice(c.value, F.struct(*order)).alias(name)
            for name, c in columns.items()
        )
    )
    carry_over = summaries.select(
        "_slice",
        *(
            c.over(F.col(name), group_window).alias(f"_carried_{name}")
            for name, c in columns.items()
        ),
    )
    partials = sliced.withColumns(
        {name: c.over(c.value, slice_window) for name, c in columns.items()}
    )
    return partials.join(carry_over, "_slice").select(
        *df.columns,
        *(
            c.combine(F.col(n), F.col(f"_carried_{n}")).alias(n)
            for n, c in columns.items()
        ),
    )


def id_slice(unique_id: str) -> Column:
    """Bucket a unique integer sort key into slices of at most 65,536 consecutive ids."""
    return F.shiftright(unique_id, ID_SLICE_BITS)


def magnitude_slice(number: Column) -> Column:
    """Bucket a numeric sort key into log-scale slices of values within about 0.1% of each other."""
    return F.floor(F.signum(number) * F.log1p(F.abs(number.cast("double"))) * 1000)


def with_range_slices(df: DataFrame, sort_by: Sequence[str], name: str) -> DataFrame:
    """Assign roughly equal-sized slices by range partitioning, for keys with no natural buckets.

    Range boundaries are sampled, so the result is materialized to keep the slice ids stable.
    """
    return materialize(
        df.repartitionByRange(*sort_by).withColumn(name, F.spark_partition_id())
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
