"""Runs each data quality rule separately on the stored incidents and returns its findings."""

from pyspark.sql import DataFrame, SparkSession

from blotter import preset
from blotter.operators import validation
from blotter.sources.dataset import read_incidents, read_known_types


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored files contain every loaded column."""
    stored = spark.read.parquet(f"{data_dir}/incidents.parquet")
    return validation.validate(stored, [validation.RequiredColumns()]).to_frame(spark)


def check_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dated before the first day on record and those dated after the export."""
    return _run_validation_rule(
        spark, data_dir, validation.DateRange(preset.FIRST_DAY, preset.EXPORT_DAY)
    )


def check_bounding_box_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check bounding box violations as a percentage of the row count."""
    return _run_validation_rule(spark, data_dir, validation.BoxViolationRate())


def check_domain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each known offense type and check that each has at least one."""
    return _run_validation_rule(
        spark, data_dir, validation.TypesPresent(read_known_types(spark, data_dir))
    )


def check_domain_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with an unknown offense type and check that there are none."""
    return _run_validation_rule(
        spark, data_dir, validation.TypesKnown(read_known_types(spark, data_dir))
    )


def check_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fraction of null and NaN values in each loaded column."""
    return _run_validation_rule(spark, data_dir, validation.NullRates())


def _run_validation_rule(
    spark: SparkSession, data_dir: str, rule: validation.Rule
) -> DataFrame:
    return validation.validate(read_incidents(spark, data_dir), [rule]).to_frame(spark)
