"""Merges the change feed into the stored incidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.versions import VERSION_ORDER, snapshot_versions
from blotter.schema import LOADED_COLUMNS
from blotter.sinks.file_table import FileStore, FileTable
from blotter.sinks.keyed_table import KeyedTable
from blotter.sources.dataset import read_incidents, read_table


def incident_table(file_table: FileTable) -> KeyedTable:
    """Return a table of each incident's latest version, treating withdrawals as tombstones."""
    return KeyedTable(file_table, ["incident_id"], VERSION_ORDER, deleted="withdrawn")


def create_incident_table(
    incidents: DataFrame, file_table: FileTable, columns: Sequence[str] = LOADED_COLUMNS
) -> KeyedTable:
    """Create an :func:`incident_table` from the snapshot, deduplicated but not otherwise cleaned."""
    file_table.create(
        snapshot_versions(incidents)
        .select(*columns, *VERSION_ORDER, "withdrawn")
        .distinct()
    )
    return incident_table(file_table)


def merge_updates(table: KeyedTable, updates: DataFrame) -> None:
    """Atomically insert new incidents, update revised ones and delete withdrawn ones.

    The latest version replaces the entire row, so stale and duplicate updates have no effect.
    """
    table.upsert(updates.select(*table.files.read().columns))


def merge_incident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the incident snapshot, merge the change feed into it, and return the result."""
    file_table = FileStore.fresh(spark, "merge").table("incidents")
    table = create_incident_table(read_incidents(spark, data_dir), file_table)
    merge_updates(table, read_table(spark, data_dir, "incident_updates"))
    return table.read()
