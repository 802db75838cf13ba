"""The three published summaries.

Each is computed from ``tallies``: partial counts of ``incidents`` and ``arrests``. The counts are
additive, so one scan can feed all three summaries and changes can be applied incrementally.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import fraction_sort_key, percentage

SUMMARY_KEYS = ("incident_year", "primary_type", "month", "district")


def aggregate_counts(incidents: DataFrame, *keys: str | Column) -> DataFrame:
    """Count ``incidents`` and ``arrests`` per key."""
    return incidents.groupBy(*keys).agg(
        F.count("*").alias("incidents"), F.count_if("arrest").alias("arrests")
    )


def to_weighted_counts(incidents: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Add per-row incident and arrest counts scaled by ``weight``. Use -1 to retract rows."""
    arrests = F.col("arrest").cast("int") * weight
    return incidents.withColumns({"incidents": F.lit(weight), "arrests": arrests})


def sum_counts(tallies: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum partial counts per key."""
    return tallies.groupBy(*keys).agg(
        F.sum("incidents").alias("incidents"), F.sum("arrests").alias("arrests")
    )


def arrest_percentage() -> Column:
    """Compute ``arrest_percentage`` from the count columns, as a decimal with two places."""
    return percentage(F.col("arrests"), F.col("incidents")).alias("arrest_percentage")


def with_double_percentage(summary: DataFrame) -> DataFrame:
    """Cast ``arrest_percentage`` from decimal to double, for charts and notebooks."""
    return summary.withColumn(
        "arrest_percentage", F.col("arrest_percentage").cast("double")
    )


def by_year_and_type(tallies: DataFrame) -> DataFrame:
    """Summarize by year and offense type. The published ``arrest_count`` counts *all* incidents."""
    return sum_counts(
        tallies, F.col("incident_year").alias("year"), "primary_type"
    ).select(
        "year",
        "primary_type",
        arrest_percentage(),
        F.col("incidents").alias("arrest_count"),
    )


def by_district_and_month(tallies: DataFrame) -> DataFrame:
    """Summarize by month of year and district. ``arrest_count`` counts *all* incidents."""
    return tallies.groupBy("month", "district").agg(
        F.sum("incidents").alias("arrest_count")
    )


def arrest_rates(tallies: DataFrame) -> DataFrame:
    """Return the arrest percentage per offense type, sorted by unrounded rate, descending."""
    by_type = sum_counts(tallies, "primary_type")
    return by_type.orderBy(*_arrest_rate_desc()).select(
        "primary_type", arrest_percentage()
    )


def rank_arrest_rates(tallies: DataFrame) -> DataFrame:
    """Return :func:`arrest_rates` with a ``position`` rank. The global window has one row per type."""
    position = F.row_number().over(Window.orderBy(*_arrest_rate_desc()))
    return sum_counts(tallies, "primary_type").select(
        "primary_type", arrest_percentage(), position.alias("position")
    )


def _arrest_rate_desc() -> list[Column]:
    return [
        fraction_sort_key(F.col("arrests"), F.col("incidents")).desc(),
        F.col("primary_type"),
    ]


# Summary builders by table name, in build order.
SUMMARIES = {
    "crimes_by_year": by_year_and_type,
    "crimes_by_district": by_district_and_month,
    "arrest_rate": arrest_rates,
}
