"""Measures drift in the offense type distribution to detect recoding and reporting changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import to_wide_decimal
from blotter.operators.cleaning import select_clean_incidents
from blotter.sources.dataset import read_incidents


def measure_drift(incidents: DataFrame) -> DataFrame:
    """Measure year-over-year drift in the offense type distribution per district.

    ``distance`` is the total variation distance, from 0 (identical) to 1 (disjoint).
    ``top_type`` is the type whose share changed most.
    """
    counts = incidents.groupBy("district", "incident_year", "primary_type").count()
    # Emit each count twice: as the current value for its year and as the baseline for the next.
    stack_expr = """stack(2, incident_year, count, 0L, try_add(incident_year, 1), 0L, count)
        AS (incident_year, present, past)"""
    year_window = Window.partitionBy("district", "incident_year")
    distributions = (
        counts.select("district", "primary_type", F.expr(stack_expr))
        .repartition("district", "incident_year")
        .groupBy("district", "incident_year", "primary_type")
        .agg(F.sum("present").alias("present"), F.sum("past").alias("past"))
        .withColumn("incidents", F.sum("present").over(year_window))
        .withColumn("previous_incidents", F.sum("past").over(year_window))
        .where("incidents > 0 AND previous_incidents > 0")
    )

    # Use a common denominator so that share differences are integers and ties are exact.
    current_total = F.col("incidents")
    prev_total = F.col("previous_incidents")
    diff = F.abs(
        to_wide_decimal("present") * prev_total
        - to_wide_decimal("past") * current_total
    )
    denominator = current_total.cast("double") * prev_total
    return distributions.groupBy(
        "district", "incident_year", "incidents", "previous_incidents"
    ).agg(
        (F.sum(diff) / (2 * denominator)).alias("distance"),
        F.min_by("primary_type", F.struct(-diff, "primary_type")).alias("top_type"),
    )


def type_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each district's year-over-year offense type drift for clean incidents."""
    incidents = read_incidents(spark, data_dir)
    return measure_drift(
        select_clean_incidents(incidents, "district", "incident_year", "primary_type")
    )
