"""Alerts for job stages that started but did not finish in time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numbers import floor_div
from blotter.functions.wallclock import epoch_day, epoch_micros, to_micros
from blotter.operators.joins import salted_join
from blotter.operators.ranges import in_ranges, compute_covering_ranges
from blotter.sinks.file_table import FileStore, FileTable
from blotter.sinks.keyed_table import KeyedTable
from blotter.sources.dataset import stream_table
from blotter.sources.run_log import log_records
from blotter.streaming.runner import StreamJob
from blotter.streaming.state import create_empty_batch


def alert_table(files: FileTable) -> KeyedTable:
    """Return the table of unmatched start events. A resolved alert is never reopened."""
    return KeyedTable(
        files, ["line_id"], ["answered"], deleted="answered", index=_partition_by_day()
    )


def mark_answered(
    start_events: DataFrame, end_events: DataFrame, timeout: timedelta
) -> DataFrame:
    """Add ``answered``: whether a later log line ends the stage within ``timeout``.

    End events are deduplicated to one per second, and each start is compared only with the two time
    buckets its timeout overlaps. This bounds the candidates per start, regardless of log volume.
    """
    logged_at = F.col("logged_at")
    join_keys = ["log_id", "stage", "stretch"]
    time_bucket = floor_div(epoch_micros(logged_at), to_micros(timeout))
    candidates = (
        end_events.groupBy("log_id", "stage", "logged_at")
        .agg(F.max("line_id").alias("line_id"))
        .withColumn("stretch", F.explode(F.array(time_bucket - 1, time_bucket)))
        .groupBy(*join_keys)
        .agg(F.collect_list(F.struct("logged_at", "line_id")).alias("endings"))
    )

    def matches_start(end_event: Column) -> Column:
        return (end_event.line_id > F.col("line_id")) & end_event.logged_at.between(
            logged_at, logged_at + timeout
        )

    joined = salted_join(
        start_events.withColumn("stretch", time_bucket),
        candidates,
        join_keys,
        "line_id",
    )
    has_matching_end = F.coalesce(F.exists("endings", matches_start), F.lit(False))
    return joined.select(*start_events.columns, has_matching_end.alias("answered"))


def unfinished_stages_job(
    lines: DataFrame,
    alert_files: FileTable,
    end_event_files: FileTable,
    timeout: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Build a job that raises an alert per unmatched start and resolves it when a match arrives.

    End events are also stored, because a start can arrive after its end event. Each batch reads
    only the alerts and end events near its date ranges.
    """
    empty_alerts = (
        _parse_stage_events(create_empty_batch(lines))
        .drop("event")
        .withColumn("answered", F.lit(False))
    )
    alerts = alert_table(alert_files).create_if_absent(empty_alerts)
    end_event_keys = ["log_id", "stage", "logged_at"]
    end_events = KeyedTable(
        end_event_files, end_event_keys, ["line_id"], index=_partition_by_day()
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        new_starts = batch.where("event = 'started'").drop("event").distinct()
        new_ends = batch.where("event <> 'started'").drop("event")
        end_events.upsert(new_ends, batch_id)

        day_ranges = compute_covering_ranges(batch, epoch_day("logged_at"))
        day_filter = in_ranges(day_ranges, "day", margin=timeout.days + 1)
        new_alerts = mark_answered(
            new_starts, end_events.read(day_filter), timeout
        ).where("NOT answered")
        resolved_alerts = mark_answered(
            alerts.read(day_filter), new_ends, timeout
        ).where("answered")
        alerts.upsert(resolved_alerts.union(new_alerts), batch_id)

    return StreamJob(
        lines, apply_batch, f"{alert_files.path}/checkpoint", _parse_stage_events
    )


def stream_unfinished_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log lines and return the stages that did not finish within ten minutes."""
    store = FileStore.fresh(spark, "stream-alerts")
    lines = stream_table(spark, data_dir, "run_log")
    unfinished_stages_job(
        lines, store.table("alerts"), store.table("stage_endings")
    ).drain()
    return (
        alert_table(store.table("alerts"))
        .read()
        .withColumnRenamed("logged_at", "started_at")
    )


def _parse_stage_events(lines: DataFrame) -> DataFrame:
    return log_records(lines, "log_id", "stage", "logged_at", "event").dropna(
        subset="event"
    )


def _partition_by_day() -> dict[str, Column]:
    return {"day": epoch_day("logged_at")}
