"""Reporting delays for new incidents, which indicate how long recent figures stay provisional."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import keep_first
from blotter.operators.quantiles import quantile, rank_values
from blotter.sources.dataset import read_incidents, read_table


def compute_reporting_delays(
    incidents: DataFrame, updates: DataFrame, late_days: int = 30
) -> DataFrame:
    """Summarize, per offense type, the calendar days until a new incident's first update arrives.

    An incident is new if it is not in the snapshot. Incidents with no date, or dated after their
    arrival, are excluded. ``late_share`` is the fraction delayed by more than ``late_days``.
    """
    delay_days = F.datediff("received_at", "occurred_at").alias("days")
    delays = updates.select("incident_id", "update_id", "primary_type", delay_days)
    first_reports = (
        keep_first(delays, ["incident_id"], ["update_id"])
        .where("days >= 0")
        .join(incidents.select("incident_id").distinct(), "incident_id", "left_anti")
    )
    late_count = F.sum(F.when(F.col("value") > late_days, F.col("copies")).otherwise(0))
    return (
        rank_values(first_reports, ["primary_type"], "days")
        .groupBy("primary_type")
        .agg(
            F.sum("copies").alias("reports"),
            quantile(0.5).alias("median_days"),
            quantile(0.95).alias("p95_days"),
            (late_count / F.sum("copies")).alias("late_share"),
        )
    )


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting delays in days per offense type, to help choose late-data thresholds."""
    updates = read_table(spark, data_dir, "incident_updates")
    return compute_reporting_delays(read_incidents(spark, data_dir), updates)
