"""Applies each cleaning step separately to the stored incidents and counts what it would remove."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import missing_flags
from blotter.operators.cleaning import drop_incomplete, keep_inside, standardize_names
from blotter.preset import CITY_BOX
from blotter.schema import LOADED_COLUMNS, LOADED_FIELDS
from blotter.sources.dataset import read_loaded_columns


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null or NaN in any loaded column."""
    return drop_incomplete(read_loaded_columns(spark, data_dir))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rows on all loaded columns."""
    return read_loaded_columns(spark, data_dir).distinct()


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename columns to their standardized CSV headers, such as ``Id`` and ``Fbi Code``."""
    headers = (field.header for field in LOADED_FIELDS)
    return standardize_names(read_loaded_columns(spark, data_dir).toDF(*headers))


def filter_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows inside the city's bounding box, including its boundary."""
    return keep_inside(read_loaded_columns(spark, data_dir))


def count_null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN cells. The total can exceed the number of incomplete rows."""
    incidents = read_loaded_columns(spark, data_dir)
    null_counts = map(F.count_if, missing_flags(incidents).values())
    return incidents.agg(sum(null_counts).alias("null_cells"))


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows after the first occurrence, including rows with nulls."""
    row_counts = read_loaded_columns(spark, data_dir).groupBy(*LOADED_COLUMNS).count()
    return row_counts.agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicates")
    )


def count_out_of_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows removed by the bounding box filter, including those without coordinates."""
    out_of_bounds = F.count_if(~CITY_BOX.contains())
    return read_loaded_columns(spark, data_dir).agg(
        out_of_bounds.alias("out_of_bounds")
    )
