"""Incremental load of delivered incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import clean, is_clean, keep_first
from blotter.preset import TARGET_TABLE
from blotter.schema import LOADED_COLUMNS
from blotter.sinks.file_table import FileStore
from blotter.sinks.tables import Table
from blotter.sources.csv_records import filter_well_formed
from blotter.sources.dataset import read_loaded_columns, read_table
from blotter.sources.deliveries import parse_delivered_records

ARRIVAL_ORDER = ("received_at", "delivery_id", "record_no")


def append_new_incidents(files: DataFrame, target: Table) -> None:
    """Append the earliest clean record of each incident that is not already in the target.

    Existing rows are not rewritten, and only their ids are read. The append is atomic and
    deduplicated against the target itself, so it is idempotent, even after an interrupted run.
    """
    records = filter_well_formed(
        parse_delivered_records(files, "received_at"), *ARRIVAL_ORDER
    )
    earliest_records = keep_first(
        records.where(is_clean(records)), ["incident_id"], ARRIVAL_ORDER
    )
    new_records = earliest_records.join(
        target.read().select("incident_id"), "incident_id", "left_anti"
    )
    target.append(new_records.select(*LOADED_COLUMNS, "delivery_id"))


def append_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned snapshot, append newly delivered incidents, and return the appended rows."""
    target = FileStore.fresh(spark, "incremental-load").table(TARGET_TABLE)
    snapshot = clean(read_loaded_columns(spark, data_dir))
    target.create(snapshot.withColumn("delivery_id", F.lit(None).cast("bigint")))
    append_new_incidents(read_table(spark, data_dir, "delivery_files"), target)
    return target.read().where(F.col("delivery_id").isNotNull())
