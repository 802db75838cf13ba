"""Incident version history (SCD Type 2) and point-in-time summaries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import summaries
from blotter.operators.cleaning import is_clean
from blotter.operators.joins import lookup
from blotter.operators.ordered import (
    following,
    previous,
    sum_before,
    with_range_slices,
    with_running_aggregates,
)
from blotter.operators.versions import VERSION_ORDER, union_versions
from blotter.sinks.file_table import FileStore
from blotter.sources.dataset import read_incidents, read_table

TRACKED_COLUMNS = ("primary_type", "arrest", "district", "withdrawn")
REPORTING_DAYS = (
    date(2026, 1, 1),
    date(2026, 2, 1),
    date(2026, 3, 1),
    date(2026, 4, 1),
)
MAX_VERSIONS_PER_TASK = 100_000


def build_version_history(
    incidents: DataFrame,
    updates: DataFrame,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
    max_versions_per_task: int = MAX_VERSIONS_PER_TASK,
) -> DataFrame:
    """Return one row per change to an incident's tracked columns, with its validity period.

    Most incidents use a regular window. Hot keys with more than ``max_versions_per_task`` updates
    are range-partitioned by version to avoid sorting them in a single task.
    """
    versions = union_versions(
        incidents, updates, F.struct(*tracked_columns).alias("state")
    )
    hot_keys = (
        updates.groupBy("incident_id")
        .count()
        .where(F.col("count") > max_versions_per_task)
    )
    if hot_keys.isEmpty():
        return _build_validity_periods(versions.distinct(), slice_by=None)

    flagged = lookup(versions.distinct(), hot_keys, ["incident_id"], "update_id")
    is_hot_key = F.col("count").isNotNull()
    sliced = with_range_slices(
        flagged.where(is_hot_key), ["incident_id", *VERSION_ORDER], "slice"
    )
    return _build_validity_periods(flagged.where(~is_hot_key), None).union(
        _build_validity_periods(sliced, F.col("slice"))
    )


def arrest_rates_as_of(
    incidents: DataFrame,
    updates: DataFrame,
    as_of_dates: Sequence[date] = REPORTING_DAYS,
) -> DataFrame:
    """Compute the arrest rate per type for clean incidents, as of the start of each date.

    A single aggregation selects each incident's latest version for all dates.
    """
    clean_type = F.when(is_clean(incidents), F.col("primary_type")).alias(
        "primary_type"
    )
    versions = union_versions(
        incidents, updates, "received_at", "withdrawn", "arrest", clean_type
    )
    active_type = F.when(~F.col("withdrawn"), F.col("primary_type")).alias(
        "primary_type"
    )
    version = F.struct(*VERSION_ORDER, active_type, "arrest")

    def latest_version_as_of(day: date) -> Column:
        has_arrived = F.col("received_at").isNull() | (
            F.col("received_at").cast("date") < day
        )
        return F.max(F.when(has_arrived, version)).withField("known_on", F.lit(day))

    states = (
        versions.groupBy("incident_id")
        .agg(F.array(*map(latest_version_as_of, as_of_dates)).alias("states"))
        .select(F.inline("states"))
        .where(F.col("primary_type").isNotNull())
    )
    counts = summaries.aggregate_counts(states, "known_on", "primary_type")
    return summaries.with_double_percentage(
        counts.select("*", summaries.arrest_percentage())
    )


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of changes to type, arrest, district and withdrawal status."""
    table = FileStore.fresh(spark, "history").table("incident_history")
    updates = read_table(spark, data_dir, "incident_updates")
    table.overwrite(build_version_history(read_incidents(spark, data_dir), updates))
    return table.read()


def summary_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrest rates as of each month start, January to April 2026, to show restatements."""
    updates = read_table(spark, data_dir, "incident_updates")
    return arrest_rates_as_of(read_incidents(spark, data_dir), updates)


def _build_validity_periods(versions: DataFrame, slice_by: Column | None) -> DataFrame:
    window_args = (["incident_id"], VERSION_ORDER, slice_by)
    with_previous = with_running_aggregates(
        versions, *window_args, before=previous(F.col("state"))
    )
    changes = with_running_aggregates(
        with_previous.where(~F.col("state").eqNullSafe(F.col("before"))),
        *window_args,
        earlier_changes=sum_before(F.lit(1)),
        next_change=following(F.struct("updated_on")),
    )
    return changes.select(
        "incident_id",
        (F.col("earlier_changes") + 1).cast("int").alias("version_no"),
        "state.*",
        F.col("updated_on").alias("valid_from"),
        F.col("next_change.updated_on").alias("valid_to"),
        F.col("next_change").isNull().alias("is_current"),
    )
