"""Computes data quality metrics per column and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    TimestampNTZType,
)

from blotter.functions.columns import first_matching_label, missing_flags, quoted
from blotter.operators.validation import ValidationThresholds
from blotter.session import create_small_df
from blotter.sources.dataset import read_incidents, read_loaded_columns

# Every column is cast to one of these four types, each wide enough to preserve its group's values.
_PROFILE_TYPE_GROUPS = {
    "integer": ((IntegralType,), "bigint"),
    "real": ((FractionalType,), "double"),
    "time": ((TimestampNTZType,), "timestamp_ntz"),
    "text": ((DataType,), "string"),
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's missing count, exact distinct count, mode frequency and range.

    All metrics are derived from (column, value) counts computed in a single scan.
    """
    missing = missing_flags(df)
    value_structs = (
        F.struct(
            F.lit(index).alias("position"),
            *_build_typed_value_columns(field, missing[field.name]),
        )
        for index, field in enumerate(df.schema)
    )
    counts = (
        df.select(F.inline(F.array(*value_structs)))
        .groupBy("position", *_PROFILE_TYPE_GROUPS)
        .count()
    )

    has_value = F.greatest(
        *(F.col(group).isNotNull() for group in _PROFILE_TYPE_GROUPS)
    )
    numeric_value = F.coalesce(F.col("integer").cast("double"), "real")
    metrics = counts.groupBy("position").agg(
        F.sum(F.when(~has_value, F.col("count"))).alias("missing"),
        F.count_if(has_value).alias("distinct_values"),
        F.max(F.when(has_value, F.col("count"))).alias("top_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.max(F.length("text")).alias("max_length"),
    )
    column_metadata = create_small_df(
        df.sparkSession,
        [
            (index, name, sql_type == "string")
            for index, (name, sql_type) in enumerate(df.dtypes)
        ],
        "position int, column_name string, is_text boolean",
    )
    return (
        column_metadata.join(metrics, "position", "left")
        .withColumn("max_length", F.when(F.col("is_text"), F.col("max_length")))
        .fillna(0, ["missing", "distinct_values", "top_count"])
        .drop("position", "is_text")
    )


def compute_quality_by_group(
    df: DataFrame,
    keys: Sequence[str],
    thresholds: ValidationThresholds = ValidationThresholds(),
) -> DataFrame:
    """Count nulls, duplicates and bounding box violations per group and check the thresholds."""
    frequency = F.col("_copies")
    null_aggs = {
        name: F.sum(flag.cast("int") * frequency)
        for name, flag in missing_flags(df).items()
    }
    group_metrics = (
        df.groupBy(*map(quoted, df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(frequency - 1).alias("duplicate_rows"),
            F.sum(thresholds.box.violations() * frequency).alias("box_violations"),
            F.struct(*(count.alias(name) for name, count in null_aggs.items())).alias(
                "gaps"
            ),
        )
    )
    null_counts = {name: F.col("gaps")[name] for name in null_aggs}
    max_nulls = F.col("worst")
    row_count = F.col("row_count")
    worst_column = first_matching_label(
        {name: count == max_nulls for name, count in null_counts.items()}
    )
    passed = thresholds.allows_null_rate(
        max_nulls / row_count
    ) & thresholds.allows_box_violations(F.col("box_violations"), row_count)
    return group_metrics.withColumn("worst", F.greatest(*null_counts.values())).select(
        *keys,
        row_count,
        sum(null_counts.values()).alias("null_cells"),
        "duplicate_rows",
        "box_violations",
        F.when(max_nulls > 0, worst_column).alias("worst_column"),
        (max_nulls / row_count).alias("worst_null_rate"),
        passed.alias("passed"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 22 incident columns to help choose data types and validation thresholds."""
    return profile_columns(read_incidents(spark, data_dir))


def quality_by_year_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality by year and district to expose issues that table-level metrics hide."""
    return compute_quality_by_group(
        read_loaded_columns(spark, data_dir), ["incident_year", "district"]
    )


def _build_typed_value_columns(field: StructField, is_missing: Column) -> list[Column]:
    field_group = next(
        group
        for group, (types, _) in _PROFILE_TYPE_GROUPS.items()
        if isinstance(field.dataType, types)
    )
    value = F.when(~is_missing, F.col(quoted(field.name)))
    return [
        (value if group == field_group else F.lit(None)).cast(sql_type).alias(group)
        for group, (_, sql_type) in _PROFILE_TYPE_GROUPS.items()
    ]
