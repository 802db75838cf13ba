"""Applies the change feed to the stored incidents as it arrives."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.versions import VERSION_ORDER
from blotter.plans.changes.merge import create_incident_table
from blotter.sinks.file_table import FileStore
from blotter.sinks.keyed_table import KeyedTable
from blotter.sources.dataset import read_incidents, stream_table
from blotter.streaming.runner import StreamJob

LIVE_COLUMNS = (
    "incident_id",
    "case_number",
    "occurred_at",
    "primary_type",
    "arrest",
    "district",
    "x_coordinate",
    "y_coordinate",
)


def merge_job(updates: DataFrame, table: KeyedTable) -> StreamJob:
    """Build a job that upserts each batch into an incident table.

    The table handles version ordering and keeps tombstones for withdrawals, so the stream is
    stateless and the cost of a batch depends only on its size.
    """
    versions = updates.select(*table.files.read().columns)
    return StreamJob(versions, table.upsert, f"{table.files.path}/checkpoint")


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the incident snapshot, stream the change feed into it, and return the table."""
    files = FileStore.fresh(spark, "stream-merge").table("incidents")
    table = create_incident_table(read_incidents(spark, data_dir), files, LIVE_COLUMNS)
    merge_job(stream_table(spark, data_dir, "incident_updates"), table).drain()
    return table.read().select(*LIVE_COLUMNS, *VERSION_ORDER)
