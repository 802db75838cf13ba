"""Approximate coordinate quantiles, for setting or tightening the bounding box."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import drop_incomplete
from blotter.sources.dataset import read_incidents

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def compute_coordinate_quantiles(
    incidents: DataFrame, percents: Sequence[int] = PERCENTS, accuracy: int = 10_000
) -> DataFrame:
    """Estimate quantiles of latitude and absolute longitude per district.

    The relative rank error is at most 1/``accuracy``.
    """
    coordinates = incidents.select(
        "district", "latitude", F.abs("longitude").alias("longitude")
    )
    unpivoted_df = coordinates.unpivot(
        "district", ["latitude", "longitude"], "axis", "value"
    )
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percents], accuracy
    )
    return (
        drop_incomplete(unpivoted_df, ["value"])
        .groupBy("district", "axis")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .withColumn("percent", F.get(F.lit(list(percents)), "index"))
        .select("district", "axis", "percent", "value_count", "estimate")
    )


def approx_coordinate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of each district's raw coordinates, to help choose the bounding box."""
    return compute_coordinate_quantiles(read_incidents(spark, data_dir))
