"""Checks incidents for cross-field consistency and against type, code and beat reference data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import matching_labels
from blotter.operators.joins import lookup
from blotter.operators.validation import TypesKnown
from blotter.sources.dataset import read_incidents, read_known_types, read_table

COORDINATE_TOLERANCE_DEGREES = 0.001
_LOCATION_PATTERN = r"\A\((-?\d+(?:\.\d+)?), (-?\d+(?:\.\d+)?)\)\z"


def find_inconsistencies(
    incidents: DataFrame, codes: DataFrame, beats: DataFrame
) -> DataFrame:
    """Return one row per incident and ``problem``, ignoring comparisons with missing values."""
    code_types = codes.select("iucr", F.col("primary_type").alias("code_type"))
    beat_districts = beats.select("beat", F.col("district").alias("beat_district"))
    checks = {
        "year_mismatch": F.col("incident_year") != F.year("occurred_at"),
        "updated_before_occurred": F.col("updated_on") < F.col("occurred_at"),
        "unknown_code": F.col("iucr").isNotNull() & F.col("code_type").isNull(),
        "code_type_mismatch": F.col("primary_type") != F.col("code_type"),
        "unknown_beat": F.col("beat").isNotNull() & F.col("beat_district").isNull(),
        "beat_district_mismatch": F.col("district") != F.col("beat_district"),
        "location_mismatch": _has_location_mismatch(1, "latitude")
        | _has_location_mismatch(2, "longitude"),
    }
    return (
        incidents.transform(lookup, code_types, ["iucr"], "incident_id")
        .transform(lookup, beat_districts, ["beat"], "incident_id")
        .select("incident_id", F.explode(matching_labels(checks)).alias("problem"))
        .distinct()
    )


def cross_field_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents whose fields are individually valid but mutually inconsistent."""
    codes, beats = (
        read_table(spark, data_dir, name) for name in ("offense_codes", "beat_areas")
    )
    return find_inconsistencies(read_incidents(spark, data_dir), codes, beats)


def unexpected_primary_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offense types that do not exactly match a known type. The check passes if empty."""
    return (
        read_incidents(spark, data_dir)
        .where(TypesKnown(read_known_types(spark, data_dir)).is_unknown())
        .groupBy("primary_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("incident_id").alias("incident_count"),
            F.min("incident_id").alias("first_incident_id"),
        )
    )


def _has_location_mismatch(group_index: int, column: str) -> Column:
    extracted = F.regexp_extract("location_text", _LOCATION_PATTERN, group_index)
    parsed_coord = F.when(extracted != "", extracted).cast("double")
    return ~F.isnan(column) & (
        F.abs(parsed_coord - F.col(column)) > COORDINATE_TOLERANCE_DEGREES
    )
