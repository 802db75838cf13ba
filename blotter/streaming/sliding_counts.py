"""Sliding-window counts of newly reported incidents per district."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.summaries import aggregate_counts
from blotter.sinks.file_table import FileStore, FileTable
from blotter.sources.dataset import stream_table
from blotter.streaming.runner import StreamJob
from blotter.streaming.state import RunningTotals, deduplicate_stream

_REPORT_COLUMNS = (
    "update_id",
    "received_at",
    "withdrawn",
    "occurred_at",
    "district",
    "arrest",
)


def sliding_counts_job(
    updates: DataFrame,
    counts: FileTable,
    late_reports: FileTable,
    window_days: int = 7,
    max_delay: timedelta = timedelta(days=30),
) -> StreamJob:
    """Build a job that counts each incident's first message in every window covering its event time.

    Windows start at each midnight. A first message received more than ``max_delay`` after the
    incident is routed to ``late_reports``. Batches must arrive in ``update_id`` order; rows within
    a batch may be unordered.
    """
    reports = deduplicate_stream(
        updates.select("incident_id", *_REPORT_COLUMNS), ["incident_id"], "update_id"
    )
    delay = F.col("received_at") - F.col("occurred_at")

    def count_by_window(batch: DataFrame) -> DataFrame:
        on_time_reports = batch.where(delay.between(timedelta(0), max_delay))
        valid_reports = on_time_reports.where(
            ~F.col("withdrawn") & F.col("district").isNotNull()
        )
        daily_counts = aggregate_counts(
            valid_reports, "district", F.col("occurred_at").cast("date").alias("day")
        )
        return (
            daily_counts.withColumn("age", F.explode(F.lit(list(range(window_days)))))
            .withColumn("window_start", F.date_sub("day", "age"))
            .select("district", "window_start", "incidents", "arrests")
        )

    totals = RunningTotals(
        counts, ["district", "window_start"], count_by_window
    ).prepare(reports)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        late_reports.append_batch(batch.where(delay > max_delay), batch_id)
        totals.add(batch, batch_id)

    return StreamJob(reports, apply_batch, f"{counts.path}/checkpoint")


def stream_district_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into a table of seven-day counts per district and return it."""
    store = FileStore.fresh(spark, "stream-windows")
    updates = stream_table(spark, data_dir, "incident_updates", split_backlog=False)
    sliding_counts_job(
        updates, store.table("window_counts"), store.table("late_reports")
    ).drain()
    return store.table("window_counts").read()
