"""Monitors daily data quality of the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import missing_flags
from blotter.functions.wallclock import wall_clock_literal
from blotter.operators.validation import ValidationThresholds, TypesKnown
from blotter.schema import LOADED_COLUMNS
from blotter.sinks.file_table import FileStore, FileTable
from blotter.sources.dataset import read_limits, stream_table
from blotter.streaming.runner import StreamJob
from blotter.streaming.state import RunningTotals, deduplicate_stream

NULL_COUNTERS = tuple(f"missing_{name}" for name in LOADED_COLUMNS)


def quality_monitor_job(
    updates: DataFrame, table: FileTable, thresholds: ValidationThresholds
) -> StreamJob:
    """Build a job that tracks metrics and pass/fail status per arrival day. Failures do not stop it."""
    occurred_at = F.col("occurred_at")
    flags = {
        "messages": F.lit(1),
        "bad_dates": (occurred_at < wall_clock_literal(thresholds.first_day))
        | (occurred_at > F.col("received_at")),
        "box_violations": thresholds.box.violations(),
        "unknown_types": TypesKnown(thresholds.known_types).is_unknown(),
    } | dict(zip(NULL_COUNTERS, missing_flags(updates, LOADED_COLUMNS).values()))
    new_messages = deduplicate_stream(
        updates.select(
            "update_id",
            F.col("received_at").cast("date").alias("day"),
            *(
                F.zeroifnull(flag.cast("int")).alias(name)
                for name, flag in flags.items()
            ),
        )
    )

    def aggregate_daily_metrics(batch: DataFrame) -> DataFrame:
        return batch.groupBy("day").agg(*(F.sum(name).alias(name) for name in flags))

    def evaluate_thresholds(daily_metrics: DataFrame) -> DataFrame:
        message_count = F.col("messages")
        worst_null_rate = F.greatest(*NULL_COUNTERS) / message_count
        passed = (
            (F.col("bad_dates") == 0)
            & thresholds.allows_box_violations(F.col("box_violations"), message_count)
            & thresholds.allows_null_rate(worst_null_rate)
        )
        return daily_metrics.withColumns(
            {"worst_null_rate": worst_null_rate, "passed": passed}
        )

    totals = RunningTotals(
        table, ["day"], aggregate_daily_metrics, evaluate_thresholds
    ).prepare(new_messages)
    return StreamJob(new_messages, totals.add, f"{table.path}/checkpoint")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into a data quality table and return the daily metrics."""
    table = FileStore.fresh(spark, "stream-quality").table("feed_quality")
    updates = stream_table(spark, data_dir, "incident_updates")
    quality_monitor_job(updates, table, read_limits(spark, data_dir)).drain()
    return table.read().drop(*NULL_COUNTERS)
