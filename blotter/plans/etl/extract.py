"""Standalone extract stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv_text import parse_value, split_fields
from blotter.operators.enrichment import with_calendar_fields
from blotter.plans.etl.runs import empty_if_rejected
from blotter.schema import EXTRACTED_SCHEMA, LOADED_COLUMNS
from blotter.sources.csv_files import read_csv
from blotter.sources.csv_records import cast_records, filter_well_formed
from blotter.sources.export_lines import read_raw_records, restore_export


@empty_if_rejected(EXTRACTED_SCHEMA)
def extract_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export's CSV files as typed records, adding month, weekday and hour."""
    return with_calendar_fields(read_csv(spark, *restore_export(spark, data_dir)))


def hours_ignoring_meridiem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by year, actual hour, and the legacy hour parsed with ``ignore_meridiem``.

    Older loaders dropped AM/PM. This reconciles their tables with those loaded since.
    """
    records = read_raw_records(spark, data_dir)
    date_index = F.col("layout.indexes")[LOADED_COLUMNS.index("occurred_at")]
    date_text = F.get(split_fields(F.col("record")), date_index)
    legacy_timestamp = parse_value(date_text, "timestamp_ntz", ignore_meridiem=True)
    return (
        filter_well_formed(
            cast_records(records.withColumn("legacy", legacy_timestamp)), "legacy"
        )
        .where(F.col("occurred_at").isNotNull())
        .groupBy(
            "incident_year",
            F.hour("occurred_at").alias("hour"),
            F.hour("legacy").alias("legacy_hour"),
        )
        .agg(F.count("*").alias("records"))
    )
