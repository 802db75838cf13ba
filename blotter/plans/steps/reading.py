"""Individual steps for reading the input and deriving columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv_text import parse_value
from blotter.functions.wallclock import parse_export_time
from blotter.operators.enrichment import severity, with_calendar_fields
from blotter.schema import LOADED_COLUMNS
from blotter.sources.csv_files import open_csv
from blotter.sources.csv_records import extract_fields, cast_records
from blotter.sources.dataset import read_incidents, read_loaded_columns
from blotter.sources.export_lines import read_raw_records, restore_export


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded columns from the CSV export as strings, with nulls for missing values."""
    fields = extract_fields(open_csv(spark, *restore_export(spark, data_dir)).records)
    string_columns = (
        parse_value(F.col(name), "string").alias(name) for name in LOADED_COLUMNS
    )
    return fields.select(*string_columns)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast export records to their declared types, reporting unparseable values without failing."""
    typed = cast_records(read_raw_records(spark, data_dir))
    return typed.select("line_id", *LOADED_COLUMNS, "unreadable_values")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw date string and its timestamp parsed with and without AM/PM."""
    date_text = F.col("occurred_at")
    return extract_fields(read_raw_records(spark, data_dir)).select(
        "line_id",
        date_text.alias("date_text"),
        parse_export_time(date_text).alias("occurred_at"),
        parse_export_time(date_text, ignore_meridiem=True).alias("ignoring_meridiem"),
    )


def select_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 17 loaded columns of the stored incidents. The others are pruned from the scan."""
    return read_loaded_columns(spark, data_dir)


def derive_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each incident's month, 1 to 12."""
    return with_calendar_fields(read_incidents(spark, data_dir)).select(
        "incident_id", "month"
    )


def derive_day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each incident's full English weekday name."""
    return with_calendar_fields(read_incidents(spark, data_dir)).select(
        "incident_id", "day_name"
    )


def derive_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each incident's hour, 0 to 23."""
    return with_calendar_fields(read_incidents(spark, data_dir)).select(
        "incident_id", "hour"
    )


def classify_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incident's offense type as violent, property or other."""
    return read_incidents(spark, data_dir).select(
        "incident_id", "primary_type", severity()
    )
