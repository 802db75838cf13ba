"""Incrementally refresh the stored summaries from the change feed, without a full recompute."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import summaries
from blotter.operators.cleaning import select_clean_incidents, is_clean
from blotter.operators.versions import (
    VERSION_ORDER,
    snapshot_versions,
    get_latest_per_key,
)
from blotter.sinks.file_table import FileStore
from blotter.sinks.loading import replace_summaries
from blotter.sinks.tables import Store
from blotter.sources.dataset import read_incidents, read_table
from blotter.workspace import materialize

SNAPSHOT_COUNTS_TABLE = "held_tally"


def write_summaries(incidents: DataFrame, store: Store) -> None:
    """Write summaries of the clean snapshot incidents, and the baseline counts for refreshes."""
    clean_df = select_clean_incidents(
        _with_month(incidents), *summaries.SUMMARY_KEYS, "arrest"
    )
    store.table(SNAPSHOT_COUNTS_TABLE).overwrite(
        summaries.aggregate_counts(clean_df, *summaries.SUMMARY_KEYS)
    )
    replace_summaries(store.table(SNAPSHOT_COUNTS_TABLE).read(), store)


def refresh_summaries(incidents: DataFrame, updates: DataFrame, store: Store) -> None:
    """Overwrite the stored summaries to reflect the snapshot with the updates applied.

    For each incident whose latest version comes from the change feed, the snapshot row is retracted
    and the update is counted. These deltas are added to the immutable snapshot counts, so rerunning
    with the same or a longer feed never double-counts a change.
    """
    # Materialize so that Spark knows the size and can either broadcast it or split a skewed join.
    latest_updates = materialize(
        get_latest_per_key(
            _version_contributions(updates), ["incident_id"], VERSION_ORDER
        )
    )
    snapshot = (
        _version_contributions(snapshot_versions(incidents))
        .join(latest_updates, "incident_id", "left_semi")
        .distinct()
    )
    new_version, old_version = (
        F.struct(*(f"{side}.{c}" for c in VERSION_ORDER)) for side in ("new", "old")
    )
    deltas = (
        latest_updates.alias("new")
        .join(snapshot.alias("old"), "incident_id", "left")
        .where(new_version > old_version)
        .select(
            F.expr("stack(2, new.counted, 1, old.counted, -1) AS (counted, weight)")
        )
        .where(F.col("counted").isNotNull())
        .select("counted.*", "weight")
    )
    snapshot_counts = store.table(SNAPSHOT_COUNTS_TABLE).read()
    delta_counts = summaries.to_weighted_counts(deltas, F.col("weight")).select(
        *snapshot_counts.columns
    )
    current_counts = summaries.sum_counts(
        snapshot_counts.union(delta_counts), *summaries.SUMMARY_KEYS
    )
    replace_summaries(materialize(current_counts.where("incidents > 0")), store)


def refresh_summaries_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and refresh the summaries, then return the yearly summary with a ``changed`` flag."""
    store = FileStore.fresh(spark, "refresh")
    incidents = read_incidents(spark, data_dir)
    write_summaries(incidents, store)
    before = store.table("crimes_by_year").read()
    refresh_summaries(incidents, read_table(spark, data_dir, "incident_updates"), store)
    after = store.table("crimes_by_year").read()
    flagged_df = after.join(
        before.withColumn("changed", F.lit(False)), after.columns, "left"
    )
    return summaries.with_double_percentage(flagged_df.fillna(True, "changed"))


def _with_month(incidents: DataFrame) -> DataFrame:
    return incidents.withColumn("month", F.month("occurred_at"))


def _version_contributions(versions: DataFrame) -> DataFrame:
    """Return each version's summary contribution as ``counted``, null if withdrawn or invalid."""
    is_counted = is_clean(versions) & ~F.col("withdrawn")
    contribution = F.when(
        is_counted, F.struct(*summaries.SUMMARY_KEYS, "arrest")
    ).alias("counted")
    return _with_month(versions).select("incident_id", *VERSION_ORDER, contribution)
