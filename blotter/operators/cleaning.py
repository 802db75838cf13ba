"""Cleaning steps: drop incomplete, duplicate and out-of-bounds rows, and standardize text."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from blotter.functions.columns import (
    any_of,
    count_true,
    count_where,
    concat_matching_labels,
    missing_flags,
    quoted,
)
from blotter.functions.geometry import BoundingBox
from blotter.functions.text import standard_name, title_case, trim_white_space
from blotter.operators.joins import LookupTable
from blotter.preset import CITY_BOX
from blotter.schema import LOADED_COLUMNS
from blotter.workspace import materialize_with_metrics

# Below this row count, a full shuffle is faster than finding the duplicate ids first.
MIN_ROWS_TO_PRESELECT = 1_000_000


class CleaningCounts(NamedTuple):
    """Counts of what cleaning removed, each measured on the input of the corresponding step."""

    null_cells: int
    duplicates: int
    out_of_bounds: int


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all columns)."""
    return df.where(~any_of(missing_flags(df, columns).values()))


def keep_inside(df: DataFrame, box: BoundingBox = CITY_BOX) -> DataFrame:
    """Keep rows whose coordinates are inside the bounding box."""
    return df.where(box.contains())


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_dropped_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row by ``order``, then by the other columns.

    Null is a valid key. Uses an aggregate rather than a window, so hot keys are partially
    aggregated before the shuffle.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order)]
    groups = df.groupBy(*map(quoted, keys)).agg(
        F.min(F.struct(*map(quoted, [*order, *tiebreakers]))).alias("_first"),
        F.count("*").alias("_rows"),
    )
    columns = [
        quoted(name) if name in keys else f"_first.{quoted(name)}"
        for name in df.columns
    ]
    if count_dropped_as is None:
        return groups.select(*columns)
    return groups.select(*columns, (F.col("_rows") - 1).alias(count_dropped_as))


def standardize_names(df: DataFrame) -> DataFrame:
    """Trim and title-case the column names. Raise ``ValueError`` if the new names collide."""
    names = [standard_name(name) for name in df.columns]
    collisions = [name for name, count in Counter(names).items() if count > 1]
    if collisions:
        raise ValueError(
            f"column names collide once standardised: {', '.join(collisions)}"
        )
    return df.toDF(*names)


def standardize_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and title-case the values of text columns."""
    trimmed = df.withColumns(
        {name: trim_white_space(F.col(quoted(name))) for name in columns}
    )
    return trimmed.withColumns(
        {name: title_case(F.col(quoted(name))) for name in columns}
    )


def is_clean(incidents: DataFrame, box: BoundingBox = CITY_BOX) -> Column:
    """Return a predicate for incidents inside ``box`` with no missing ``LOADED_COLUMNS`` values."""
    return ~any_of(missing_flags(incidents, LOADED_COLUMNS).values()) & box.contains()


def clean(df: DataFrame, box: BoundingBox = CITY_BOX) -> DataFrame:
    """Return distinct, complete rows inside ``box``. Both filters run before the only shuffle."""
    return keep_inside(drop_incomplete(df), box).distinct()


def select_clean_incidents(
    incidents: DataFrame, *columns: str | Column, box: BoundingBox = CITY_BOX
) -> DataFrame:
    """Select ``incident_id`` and the given columns for each clean incident.

    Loaded incidents with the same id are exact duplicates, so deduplication needs only the id and
    the requested columns. This keeps long text columns out of the shuffle.
    """
    return (
        incidents.where(is_clean(incidents, box))
        .select("incident_id", *columns)
        .distinct()
    )


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Drop exact duplicates using a mostly unique ``key``. Duplicates with a null key may remain.

    If the duplicate keys are few enough to broadcast, only their rows are shuffled.
    """
    dup_keys = LookupTable(df.groupBy(key).count().where("count > 1").select(key))
    if not dup_keys.is_small:
        return df.distinct()
    unique, candidates = (
        dup_keys.join(df, [key], key, how) for how in ("left_anti", "left_semi")
    )
    return unique.union(candidates.distinct()).select(*map(quoted, df.columns))


class ObservedCleaning:
    """Cleans incidents like :func:`clean`, collecting metrics without materializing the result.

    The metrics are observed during the first action on ``kept``. ``null_stats`` is the result of
    :meth:`gap_measures` on ``df``, if available from an earlier scan.
    """

    def __init__(
        self,
        df: DataFrame,
        box: BoundingBox = CITY_BOX,
        null_stats: Sequence[int] | None = None,
    ):
        self._gaps = null_stats or df.agg(self.gap_measures(df)).first()[0]
        is_large = self._gaps[1] >= MIN_ROWS_TO_PRESELECT
        # Finding duplicate ids scans only that column. Spark pushes the filter below the shuffle.
        rows = drop_incomplete(
            deduplicate_rows(df, "incident_id") if is_large else df.distinct()
        )
        # Observe after the shuffle. Before it, a retried task would be double-counted.
        self._seen = Observation()
        metrics = F.count("*").alias("distinct"), F.count_if(box.contains()).alias(
            "inside"
        )
        self.kept = keep_inside(rows.observe(self._seen, *metrics), box)

    @staticmethod
    def gap_measures(df: DataFrame) -> Column:
        """Return an aggregate expression for ``[null cell count, complete row count]``."""
        missing = missing_flags(df).values()
        return F.array(sum(map(count_where, missing)), count_where(~any_of(missing)))

    def counts(self) -> CleaningCounts:
        """Return removal counts per step. Blocks until an action on all of ``kept`` completes."""
        (null_cells, complete), metrics = self._gaps, self._seen.get
        duplicates = complete - metrics["distinct"]
        outside = metrics["distinct"] - metrics["inside"]
        return CleaningCounts(null_cells, duplicates, outside)


class CleaningResult(NamedTuple):
    """The result of cleaning: valid rows, rejected rows, and removal counts per step.

    ``rejects`` has one row per distinct dropped row and ``reason``, with the number of
    ``rows_dropped`` and the row's ``missing_columns``.
    """

    kept: DataFrame
    rejects: DataFrame
    counts: CleaningCounts


def triage(df: DataFrame, box: BoundingBox = CITY_BOX) -> CleaningResult:
    """Eagerly split ``df`` into valid and rejected rows, using one scan and one shuffle."""
    missing = missing_flags(df)
    row_count = F.col("_copies")
    null_count = F.col("_gaps")
    in_bounds = F.col("_inside")
    is_complete = null_count == 0
    grouped, metrics = materialize_with_metrics(
        df.groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("_copies"))
        .withColumns(
            {"_gaps": count_true(missing.values()), "_inside": box.contains()}
        ),
        null_cells=F.sum(null_count * row_count),
        duplicates=F.sum(F.when(is_complete, row_count - 1)),
        out_of_bounds=F.count(F.when(is_complete & ~in_bounds, 1)),
    )

    dropped_by_reason = {
        "missing_value": F.when(~is_complete, row_count),
        "duplicate": F.when(is_complete, row_count - 1),
        "out_of_bounds": (is_complete & ~in_bounds).cast("bigint"),
    }
    rejects = (
        grouped.where(~is_complete | ~in_bounds | (row_count > 1))
        .withColumns(dropped_by_reason)
        .unpivot(
            [*map(quoted, df.columns)],
            list(dropped_by_reason),
            "reason",
            "rows_dropped",
        )
        .where(F.col("rows_dropped") > 0)
        .withColumn(
            "missing_columns", F.nullif(concat_matching_labels(missing), F.lit(""))
        )
    )
    return CleaningResult(
        kept=grouped.where(is_complete & in_bounds).drop("_copies", "_gaps", "_inside"),
        rejects=rejects,
        counts=CleaningCounts(*(metrics[name] or 0 for name in CleaningCounts._fields)),
    )
