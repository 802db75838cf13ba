"""Incrementally updates the summary by year and offense type."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import summaries
from blotter.operators.cleaning import is_clean
from blotter.sinks.file_table import FileStore, FileTable
from blotter.sources.dataset import stream_table
from blotter.streaming.runner import StreamJob
from blotter.streaming.state import RunningTotals, deduplicate_stream

_GROUP_KEYS = ("incident_year", "primary_type")


def yearly_summary_job(incidents: DataFrame, table: FileTable) -> StreamJob:
    """Build a job that counts each clean incident once, however late a duplicate arrives."""
    new_incidents = deduplicate_stream(
        incidents.where(is_clean(incidents)).select(
            "incident_id", *_GROUP_KEYS, "arrest"
        )
    )
    totals = RunningTotals(
        table,
        _GROUP_KEYS,
        count=lambda batch: summaries.aggregate_counts(batch, *_GROUP_KEYS),
        finish=lambda counts: counts.select("*", summaries.arrest_percentage()),
    ).prepare(new_incidents)
    return StreamJob(new_incidents, totals.add, f"{table.path}/checkpoint")


def stream_summary_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incident snapshot into a summary table and return it with published column names."""
    table = FileStore.fresh(spark, "stream-summary").table("yearly_tally")
    yearly_summary_job(stream_table(spark, data_dir, "incidents"), table).drain()
    return summaries.with_double_percentage(summaries.by_year_and_type(table.read()))
