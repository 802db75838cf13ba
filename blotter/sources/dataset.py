"""Readers for a dataset folder containing one ``<table>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.validation import ValidationThresholds
from blotter.preset import EXPORT_DAY
from blotter.schema import INCIDENT_SCHEMA, LOADED_COLUMNS

TABLE_SCHEMAS = {
    "incidents": INCIDENT_SCHEMA,
    "incident_updates": (
        f"update_id bigint, received_at timestamp_ntz, withdrawn boolean, {INCIDENT_SCHEMA}"
    ),
    "extract_lines": "line_id bigint, file_id bigint, line_no bigint, line_text string",
    "delivery_files": (
        "delivery_id bigint, file_name string, received_at timestamp_ntz, file_text string"
    ),
    "run_log": "line_id bigint, log_id bigint, line_text string",
    "known_types": "primary_type string",
    "offense_codes": "iucr string, primary_type string, description string, fbi_code string",
    "beat_areas": "beat bigint, district smallint, corners array<struct<x: bigint, y: bigint>>",
}

MAX_BATCH_BYTES = 256 * 1024**3
# By default a file stream ignores files that are a week older than the newest it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def get_stored_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the columns present in a table's files. :func:`read_table` null-fills the rest."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").columns


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored incidents, which are typed but not validated or cleaned."""
    return read_table(spark, data_dir, "incidents")


def read_loaded_columns(
    spark: SparkSession, data_dir: str, name: str = "incidents"
) -> DataFrame:
    """Read an incident table, selecting the 17 columns that the batch job loads."""
    return read_table(spark, data_dir, name).select(*LOADED_COLUMNS)


def read_known_types(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Collect the fixed-size list of known offense types, sorted by code point."""
    rows = read_table(spark, data_dir, "known_types").collect()
    return tuple(sorted(row.primary_type for row in rows))


def read_limits(spark: SparkSession, data_dir: str) -> ValidationThresholds:
    """Build validation thresholds from the dataset's export date and known offense types."""
    return ValidationThresholds(
        as_of=EXPORT_DAY, known_types=read_known_types(spark, data_dir)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, split_backlog: bool = True
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive.

    A large backlog is split into several micro-batches. Backlog files are unordered, so an
    order-dependent job should disable ``split_backlog`` and sort the backlog as a single batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        **MAX_FILE_AGE_OPTIONS
    )
    if split_backlog:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    # The streaming file source only accepts a single file through a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
