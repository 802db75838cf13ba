"""Range predicates that prune the scan of a large sorted table to match a small batch."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import any_of

MAX_RANGES = 32
_MAX_SLICES = 4096


def compute_covering_ranges(
    batch: DataFrame, column: str | Column
) -> list[tuple[int, int]]:
    """Return up to ``MAX_RANGES`` inclusive ranges that cover an integer column of ``batch``.

    Ranges are split at the widest gaps, so a few outliers do not produce one overly wide range.
    """
    values = batch.select(column).toDF("value").dropna()
    for shift in range(0, 64, 8):
        buckets = values.groupBy(F.shiftright(F.col("value").cast("bigint"), shift))
        bounds = buckets.agg(F.min("value"), F.max("value")).take(_MAX_SLICES + 1)
        if len(bounds) <= _MAX_SLICES:
            break
    spans = sorted((low, high) for _, low, high in bounds)
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(spans)] if spans else []
    return [
        (spans[start][0], spans[stop - 1][1])
        for start, stop in itertools.pairwise(splits)
    ]


def in_ranges(
    ranges: list[tuple[int, int]],
    start_column: str,
    end_column: str | None = None,
    margin: int = 0,
) -> Column:
    """Check whether a column, or the interval between two, is within ``margin`` of any range.

    The predicate is pushed down to Parquet, which skips row groups and pages that cannot match.
    """
    return any_of(
        (F.col(start_column) <= high + margin)
        & (F.col(end_column or start_column) >= low - margin)
        for low, high in ranges
    )
