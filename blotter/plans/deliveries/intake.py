"""Ingest delivered files: header checks, lenient parsing, and quarantine of malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv_text import first_record, header_names
from blotter.functions.text import standard_text
from blotter.schema import LOADED_FIELDS
from blotter.sinks.file_table import FileStore
from blotter.sinks.tables import Table
from blotter.sources.csv_records import malformed, filter_well_formed
from blotter.sources.dataset import read_table
from blotter.sources.deliveries import parse_delivered_records
from blotter.workspace import materialize


def find_missing_header_columns(files: DataFrame) -> DataFrame:
    """Return each file's missing required columns and its standardized header names."""
    required_columns = F.lit([field.header for field in LOADED_FIELDS])
    return (
        files.select(
            "delivery_id", header_names(first_record(F.col("file_text"))).alias("names")
        )
        .withColumn("standard", F.transform("names", standard_text))
        .select(
            "delivery_id",
            F.size("names").alias("column_count"),
            F.array_join(F.array_except(required_columns, "names"), "|").alias(
                "missing_columns"
            ),
            F.array_join("standard", "|").alias("standard_names"),
            (F.size(F.array_distinct("standard")) < F.size("standard")).alias(
                "names_collide"
            ),
        )
    )


def stage_records_lenient(files: DataFrame, staging: Table) -> None:
    """Stage every record, with unparseable values set to null and counted."""
    staging.overwrite(parse_delivered_records(files).drop("record", "fault"))


def stage_or_quarantine(files: DataFrame, staging: Table, quarantine: Table) -> None:
    """Stage well-formed records, and quarantine malformed ones with their raw text and error."""
    records = materialize(parse_delivered_records(files))
    staging.overwrite(filter_well_formed(records, "delivery_id", "record_no"))
    quarantine.overwrite(malformed(records, "delivery_id", "record_no"))


def delivery_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing columns, so that desks can be notified before a load fails."""
    return find_missing_header_columns(read_table(spark, data_dir, "delivery_files"))


def ingest_deliveries_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered files into one typed staging table, and return it."""
    staging = FileStore.fresh(spark, "lenient-intake").table("staging")
    stage_records_lenient(read_table(spark, data_dir, "delivery_files"), staging)
    return staging.read()


def quarantine_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage or quarantine the delivered records, and return each quarantined record's error."""
    store = FileStore.fresh(spark, "strict-intake")
    files = read_table(spark, data_dir, "delivery_files")
    stage_or_quarantine(files, store.table("staging"), store.table("quarantine"))
    return store.table("quarantine").read().drop("record")
