"""Imputes missing incident coordinates with the median position of the street block."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import any_of, missing_flags
from blotter.functions.geometry import BoundingBox
from blotter.operators.joins import lookup
from blotter.operators.quantiles import lower_median, rank_values
from blotter.preset import CITY_BOX
from blotter.sources.dataset import read_incidents

POINT_COLUMNS = ("x_coordinate", "y_coordinate")
LAT_LON_COLUMNS = ("latitude", "longitude")
POSITION_COLUMNS = POINT_COLUMNS + LAT_LON_COLUMNS

# Scales float32 degrees to exact 64-bit integers so they can share a column with x/y coordinates.
_DEGREE_SCALE = 2.0**55


def compute_block_median_positions(donors: DataFrame) -> DataFrame:
    """Return the number of ``donors`` and the lower median of each position column per block."""
    scaled = {
        name: (F.col(name) * _DEGREE_SCALE).cast("bigint") for name in LAT_LON_COLUMNS
    }
    long_df = donors.withColumns(scaled).unpivot(
        "block", list(POSITION_COLUMNS), "axis", "coordinate"
    )
    medians = (
        lower_median(where=F.col("axis") == name).alias(name)
        for name in POSITION_COLUMNS
    )
    return (
        rank_values(long_df, ["block", "axis"], "coordinate")
        .groupBy("block")
        .agg(F.max("group_size").alias("donors"), *medians)
        .withColumns(
            {
                name: (F.col(name) / _DEGREE_SCALE).cast("float")
                for name in LAT_LON_COLUMNS
            }
        )
    )


def impute_positions(incidents: DataFrame, bbox: BoundingBox = CITY_BOX) -> DataFrame:
    """Impute all position columns for each incident that is missing any of them.

    Donors are incidents on the same block with a complete position inside the bounding box. The
    imputed position is null if the block has no donors.
    """
    is_incomplete = any_of(missing_flags(incidents, POSITION_COLUMNS).values())
    missing_df = (
        incidents.where(is_incomplete).select("incident_id", "block").distinct()
    )
    donors = (
        incidents.where(~is_incomplete & bbox.contains())
        .select("incident_id", "block", *POSITION_COLUMNS)
        .transform(
            lookup,
            missing_df.select("block").distinct(),
            ["block"],
            "incident_id",
            "inner",
        )
        .distinct()
    )
    imputed_df = lookup(
        missing_df, compute_block_median_positions(donors), ["block"], "incident_id"
    )
    return imputed_df.select(
        "incident_id", F.coalesce("donors", F.lit(0)).alias("donors"), *POSITION_COLUMNS
    )


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates with block medians so that the incidents remain usable."""
    return impute_positions(read_incidents(spark, data_dir))
