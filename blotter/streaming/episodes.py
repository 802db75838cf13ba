"""Sessionizes incidents into episodes per street block."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.wallclock import epoch_day
from blotter.operators.ranges import in_ranges, compute_covering_ranges
from blotter.session import create_small_df
from blotter.sinks.file_table import FileStore, FileTable
from blotter.sinks.keyed_table import KeyedTable
from blotter.sources.dataset import stream_table
from blotter.streaming.runner import StreamJob
from blotter.streaming.state import deduplicate_stream
from blotter.workspace import cached

MAX_GAP = timedelta(hours=24)
SPANS_PER_TASK = 500_000

_EPISODE_COLUMNS = ("block", "first_at", "last_at", "incidents", "arrests")
_STORED_SCHEMA = """
    block string, first_at timestamp_ntz, last_at timestamp_ntz, incidents bigint, arrests bigint,
    absorbed boolean, batch_id bigint
"""


def episode_table(files: FileTable) -> KeyedTable:
    """Return the table of current episodes, including single-incident episodes."""
    day_index = {"last_day": epoch_day("last_at"), "first_day": epoch_day("first_at")}
    return KeyedTable(
        files, ["block", "first_at"], ["batch_id"], deleted="absorbed", index=day_index
    )


def episodes_job(incidents: DataFrame, files: FileTable) -> StreamJob:
    """Build a job that sessionizes each block's incidents with a maximum gap of 24 hours.

    A session window would have to drop late rows and would send a skewed block to one task. Here a
    late row can extend an episode or merge two. Incidents on the same calendar day always share an
    episode, so each block is pre-aggregated to at most one row per day before sorting. Each batch
    reads only the episodes near its date ranges. The partition count scales with the number of
    incidents and episodes to merge, so per-task memory does not grow with batch size.
    """
    table = episode_table(files).create_if_absent(
        create_small_df(files.spark, [], _STORED_SCHEMA)
    )
    new_incidents = deduplicate_stream(
        incidents.select("incident_id", "block", "occurred_at", "arrest").dropna()
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if files.has_batch(batch_id):
            return
        daily_intervals = batch.groupBy("block", F.col("occurred_at").cast("date")).agg(
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
            F.count("*").alias("incidents"),
            F.count_if("arrest").alias("arrests"),
        )
        day_ranges = compute_covering_ranges(batch, epoch_day("occurred_at"))
        episodes_in_range = table.read(
            in_ranges(day_ranges, "first_day", "last_day", margin=MAX_GAP.days + 1)
        )
        with cached(_find_candidate_episodes(episodes_in_range, batch)) as stored:
            num_partitions = math.ceil(
                (stored.count() + batch.count()) / SPANS_PER_TASK
            )
            changes = _merge_intervals(stored, daily_intervals, num_partitions)
            table.upsert(
                changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
            )

    return StreamJob(new_incidents, apply_batch, f"{files.path}/checkpoint")


def stream_block_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incident snapshot into episodes and return those with at least two incidents."""
    files = FileStore.fresh(spark, "stream-episodes").table("episodes")
    episodes_job(stream_table(spark, data_dir, "incidents"), files).drain()
    return episode_table(files).read().where("incidents >= 2").select(*_EPISODE_COLUMNS)


def _find_candidate_episodes(episodes: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the stored episodes that the batch's incidents could extend."""
    time_bounds = batch.groupBy("block").agg(
        (F.min("occurred_at") - MAX_GAP).alias("since"),
        (F.max("occurred_at") + MAX_GAP).alias("until"),
    )
    return episodes.join(time_bounds, "block").where(
        "last_at >= since AND first_at <= until"
    )


def _merge_intervals(
    stored: DataFrame, incoming: DataFrame, num_partitions: int
) -> DataFrame:
    """Return new and updated episodes, plus tombstones for stored episodes merged into them.

    Each task windows, aggregates and sorts its blocks for writing without another shuffle. This
    needs many times the shuffle bytes Spark uses to size a task, so ``num_partitions`` is explicit.
    """
    intervals = (
        stored.select(*_EPISODE_COLUMNS, F.lit(False).alias("is_new"))
        .union(incoming.select(*_EPISODE_COLUMNS, F.lit(True)))
        .repartition(num_partitions, "block")
    )
    block_window = Window.partitionBy("block").orderBy("first_at", "is_new")
    prev_max_end = F.max("last_at").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("first_at") <= prev_max_end + MAX_GAP
    sessionized = intervals.withColumn(
        "own_start", F.when(is_within_gap, None).otherwise(F.col("first_at"))
    )
    sessionized = sessionized.withColumn("start", F.max("own_start").over(block_window))

    # An absorbed episode counts towards the merged episode and gets a tombstone under its old key.
    is_absorbed = ~F.col("is_new") & (F.col("first_at") != F.col("start"))
    tombstone_flags = F.when(is_absorbed, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    first_at = F.when(F.col("absorbed"), F.col("first_at")).otherwise(F.col("start"))
    return (
        sessionized.withColumn("absorbed", F.explode(tombstone_flags))
        .groupBy("block", first_at.alias("first_at"), "absorbed")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("incidents").alias("incidents"),
            F.sum("arrests").alias("arrests"),
            F.bool_or("is_new").alias("is_new"),
        )
        .where("is_new OR absorbed")
        .select(*_EPISODE_COLUMNS, "absorbed")
    )
