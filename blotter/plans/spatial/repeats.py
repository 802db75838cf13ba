"""Near-repeat analysis: offenses of the same type that are close in space and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import select_clean_incidents
from blotter.operators.components import connected_components
from blotter.operators.proximity import (
    ProximityConfig,
    count_prior_neighbors,
    link_nearby_incidents,
)
from blotter.sources.dataset import read_incidents

SERIAL_TYPES = ("BURGLARY", "ROBBERY", "MOTOR VEHICLE THEFT")
_MATCH_COLUMNS = ("primary_type", "occurred_at", "x_coordinate", "y_coordinate")


def find_series(
    incidents: DataFrame, proximity: ProximityConfig = ProximityConfig()
) -> DataFrame:
    """Return one row per series: a connected component of two or more nearby incidents."""
    members = connected_components(link_nearby_incidents(incidents, proximity))
    return (
        incidents.join(members.withColumnRenamed("node", "incident_id"), "incident_id")
        .groupBy("component", "primary_type")
        .agg(
            F.min("incident_id").alias("series_id"),
            F.count("*").alias("incidents"),
            F.count_distinct("block").alias("blocks"),
            F.count_if("arrest").alias("arrests"),
            F.min("occurred_at").alias("first_at"),
            F.max("occurred_at").alias("last_at"),
        )
        .select(
            "series_id",
            "primary_type",
            "incidents",
            "blocks",
            "arrests",
            "first_at",
            "last_at",
        )
    )


def near_repeat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-type offenses within 600 feet of each clean incident in the preceding week."""
    return count_prior_neighbors(
        select_clean_incidents(read_incidents(spark, data_dir), *_MATCH_COLUMNS)
    )


def offense_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find burglary, robbery and vehicle theft series, linking within 600 feet and one week."""
    candidates = read_incidents(spark, data_dir).where(
        F.col("primary_type").isin(*SERIAL_TYPES)
    )
    return find_series(
        select_clean_incidents(candidates, *_MATCH_COLUMNS, "block", "arrest")
    )
