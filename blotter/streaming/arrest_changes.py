"""Emits events for updates that add or reverse an arrest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.ordered import id_slice, max_before, with_running_aggregates
from blotter.operators.ranges import in_ranges, compute_covering_ranges
from blotter.operators.versions import VERSION_ORDER, snapshot_versions
from blotter.session import create_small_df
from blotter.sinks.file_table import FileStore, FileTable
from blotter.sinks.keyed_table import KeyedTable
from blotter.sources.dataset import read_incidents, stream_table
from blotter.streaming.runner import StreamJob
from blotter.streaming.state import create_if_absent
from blotter.workspace import cached

EVENT_SCHEMA = "update_id bigint, incident_id bigint, change string, days_after int"
_STATE_COLUMNS = ("incident_id", *VERSION_ORDER, "arrest")


def arrest_events(timeline: DataFrame) -> DataFrame:
    """Return an event for each message that changes an incident's ``arrest`` flag.

    Messages apply in ``turn`` order, and stale versions are ignored. The state before a message is
    therefore the latest preceding version: a running maximum, which can be computed in slices when
    an incident is a hot key.
    """
    version = F.struct(*VERSION_ORDER, "arrest")
    with_prior_state = with_running_aggregates(
        timeline, ["incident_id"], ["turn"], id_slice("turn"), state=max_before(version)
    )
    is_arrest_change = (version > F.col("state")) & (
        F.col("arrest") != F.col("state.arrest")
    )
    return with_prior_state.where(is_arrest_change).select(
        "update_id",
        "incident_id",
        F.when(F.col("arrest"), "arrest_made")
        .otherwise("arrest_reversed")
        .alias("change"),
        F.datediff("updated_on", "occurred_at").alias("days_after"),
    )


def arrest_changes_job(
    incidents: DataFrame, updates: DataFrame, state_files: FileTable, events: FileTable
) -> StreamJob:
    """Build a job that appends each event exactly once, seeding its state table from ``incidents``.

    Withdrawn and undated messages are ignored. Batches must arrive in ``update_id`` order; rows
    within a batch may be unordered. Each batch reads state only for the id ranges it covers.
    """
    create_if_absent(events, create_small_df(events.spark, [], EVENT_SCHEMA))
    id_index = {"sorted_id": F.col("incident_id")}
    states = KeyedTable(state_files, ["incident_id"], VERSION_ORDER, index=id_index)
    states.create_if_absent(
        snapshot_versions(incidents).select(*_STATE_COLUMNS).distinct()
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        states_in_range = states.read(
            in_ranges(compute_covering_ranges(batch, "incident_id"), "sorted_id")
        )
        # Write events first, so a replayed batch finds either its committed events or the prior state.
        with cached(_build_timeline(states_in_range, batch)) as timeline:
            events.append_batch(arrest_events(timeline), batch_id)
        states.upsert(batch.select(*_STATE_COLUMNS), batch_id)

    valid_updates = updates.where(~F.col("withdrawn") & F.col("updated_on").isNotNull())
    messages = valid_updates.select(*_STATE_COLUMNS, "occurred_at")
    return StreamJob(messages, apply_batch, f"{events.path}/checkpoint")


def stream_arrest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed against the incident snapshot and return the stored events."""
    store = FileStore.fresh(spark, "stream-arrests")
    states = store.table("arrest_states")
    events = store.table("arrest_events")
    updates = stream_table(spark, data_dir, "incident_updates", split_backlog=False)
    arrest_changes_job(read_incidents(spark, data_dir), updates, states, events).drain()
    return events.read()


def _build_timeline(states: DataFrame, messages: DataFrame) -> DataFrame:
    """Union distinct messages with their incidents' stored state, whose null ``turn`` sorts first."""
    matched_states = states.join(
        messages.select("incident_id").distinct(), "incident_id"
    )
    sequenced_messages = messages.distinct().withColumn("turn", F.col("update_id"))
    return sequenced_messages.unionByName(matched_states, allowMissingColumns=True)
