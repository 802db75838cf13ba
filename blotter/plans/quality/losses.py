"""Audits the rows rejected by cleaning and whether dropping them biases the published rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import is_clean, triage
from blotter.sinks.file_table import FileStore
from blotter.sinks.tables import Table
from blotter.sources.dataset import read_incidents, read_loaded_columns


def clean_with_rejects(
    incidents: DataFrame, clean_table: Table, rejects_table: Table
) -> None:
    """Overwrite one table with clean rows and the other with full rejected rows and reasons."""
    clean_df, rejected_df, _ = triage(incidents)
    clean_table.overwrite(clean_df)
    rejects_table.overwrite(rejected_df)


def compare_kept_and_dropped(incidents: DataFrame) -> DataFrame:
    """Compare the arrest rates of clean and rejected incidents by year and offense type."""
    is_kept = F.col("is_kept")
    arrest = F.col("arrest").cast("int")
    return (
        incidents.withColumn("is_kept", is_clean(incidents))
        .select("incident_id", "incident_year", "primary_type", "arrest", "is_kept")
        .distinct()
        .groupBy("incident_year", "primary_type")
        .agg(
            F.count_if(is_kept).alias("kept"),
            F.count_if(~is_kept).alias("dropped"),
            F.avg(F.when(is_kept, arrest)).alias("kept_arrest_rate"),
            F.avg(F.when(~is_kept, arrest)).alias("dropped_arrest_rate"),
            F.avg(arrest).alias("overall_arrest_rate"),
        )
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the dataset and return dropped row counts and rejection reasons by incident."""
    store = FileStore.fresh(spark, "rejects")
    rejects_table = store.table("rejects")
    clean_with_rejects(
        read_loaded_columns(spark, data_dir), store.table("clean"), rejects_table
    )
    return rejects_table.read().select(
        "incident_id", "reason", "rows_dropped", "missing_columns"
    )


def cleaning_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrest rates of clean and rejected incidents to detect bias in the summaries."""
    return compare_kept_and_dropped(read_incidents(spark, data_dir))
