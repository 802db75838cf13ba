"""Deterministic sampling. Rows are selected by a seeded hash of their id, regardless of order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.cleaning import select_clean_incidents
from blotter.operators.validation import ValidationThresholds
from blotter.schema import LOADED_COLUMNS
from blotter.sources.csv_records import cast_records, filter_well_formed
from blotter.sources.dataset import read_incidents
from blotter.sources.export_lines import read_raw_records

_SAMPLING_BUCKETS = 1_000_000


def estimate_null_rates(
    records: DataFrame,
    fraction: float = 0.1,
    seed: int = 1,
    thresholds: ValidationThresholds = ValidationThresholds(),
) -> DataFrame:
    """Estimate each loaded column's null rate by sampling raw records. Only the sample is parsed."""
    is_sampled = (
        F.pmod(F.xxhash64(F.lit(seed), "line_id"), F.lit(_SAMPLING_BUCKETS))
        < fraction * _SAMPLING_BUCKETS
    )
    sample = filter_well_formed(cast_records(records.where(is_sampled)))
    non_null_counts = sample.agg(
        F.count("*").alias("sample_size"),
        *(F.count(name).alias(name) for name in LOADED_COLUMNS),
    )
    null_rate = F.try_divide(F.col("sample_size") - F.col("present"), "sample_size")
    return non_null_counts.unpivot(
        "sample_size", list(LOADED_COLUMNS), "column_name", "present"
    ).select(
        "column_name",
        "sample_size",
        null_rate.alias("null_rate"),
        F.coalesce(thresholds.allows_null_rate(null_rate), F.lit(False)).alias(
            "likely_passes"
        ),
    )


def stratified_sample_by_type(
    incidents: DataFrame, rows_per_type: int = 100, seed: int = 1
) -> DataFrame:
    """Sample up to ``rows_per_type`` incidents of each type, each with its sampling ``weight``."""
    # Filtering on the rank lets Spark limit each task's rows before the shuffle.
    sort_key = F.xxhash64(F.lit(seed), "incident_id")
    rank = F.row_number().over(
        Window.partitionBy("primary_type").orderBy(sort_key, "incident_id")
    )
    sample = incidents.withColumn("draw", rank).where(F.col("draw") <= rows_per_type)
    type_counts = incidents.groupBy("primary_type").agg(F.count("*").alias("type_size"))
    weight = F.col("type_size") / F.least("type_size", F.lit(rows_per_type))
    return sample.join(type_counts, "primary_type").select(
        "incident_id", "primary_type", "type_size", weight.alias("weight")
    )


def sampled_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate null rates from a 10% sample of the export, to catch a failing null check early."""
    return estimate_null_rates(read_raw_records(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 clean incidents per offense type for manual review."""
    return stratified_sample_by_type(
        select_clean_incidents(read_incidents(spark, data_dir), "primary_type")
    )
