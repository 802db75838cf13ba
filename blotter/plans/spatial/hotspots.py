"""Hot spot detection on a square grid. All steps run on pre-aggregated counts per cell."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geometry import NEIGHBOR_OFFSETS, grid_cell, explode_to_cells
from blotter.functions.numbers import to_wide_decimal
from blotter.operators.cleaning import select_clean_incidents
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup
from blotter.sources.dataset import read_incidents
from blotter.workspace import materialize, materialize_with_metrics

# Half of the eight directions, so that each pair of adjacent cells is found once.
_FORWARD_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def score_cells(incidents: DataFrame) -> DataFrame:
    """Compute the Getis-Ord Gi* ``z_score`` of each non-empty cell over its 3x3 neighborhood.

    The study area is the bounding box of all cells with incidents. Its empty cells count toward
    the mean and standard deviation but are never materialized.
    """
    cells, metrics = materialize_with_metrics(
        incidents.groupBy("cell_x", "cell_y").count(),
        width=F.max("cell_x") - F.min("cell_x") + 1,
        height=F.max("cell_y") - F.min("cell_y") + 1,
        total=F.sum("count"),
        squares=F.sum(to_wide_decimal("count") * F.col("count")),
    )
    width, height, total, sum_squares = (int(value or 0) for value in metrics.values())
    num_cells = width * height
    window_size = len(NEIGHBOR_OFFSETS)
    scaled_variance = num_cells * sum_squares - total**2
    z_score = F.lit(None).cast("double")
    if num_cells > window_size and scaled_variance > 0:
        std_error = math.sqrt(scaled_variance / num_cells**2) * math.sqrt(
            window_size * (num_cells - window_size) / (num_cells - 1)
        )
        z_score = (
            F.col("nearby_incidents") - window_size * total / num_cells
        ) / std_error

    return (
        explode_to_cells(cells, NEIGHBOR_OFFSETS)
        .groupBy("cell_x", "cell_y")
        .agg(
            F.sum(F.when(~F.col("moved"), F.col("count"))).alias("incidents"),
            F.sum("count").alias("nearby_incidents"),
        )
        .where(F.col("incidents").isNotNull())
        .withColumn("z_score", z_score)
    )


def find_regions(incidents: DataFrame, density_factor: int = 2) -> DataFrame:
    """Group each year's dense cells into regions connected by shared edges or corners.

    A cell is dense if its count is at least ``density_factor`` times the mean of that year's
    non-empty cells. A region's id is its lowest incident id.
    """
    cell_keys = ["incident_year", "cell_x", "cell_y"]
    cells = materialize(
        incidents.groupBy(*cell_keys).agg(
            F.count("*").alias("incidents"), F.min("incident_id").alias("node")
        )
    )
    yearly_totals = cells.groupBy("incident_year").agg(
        F.count("*").alias("year_cells"), F.sum("incidents").alias("year_incidents")
    )
    dense_cells = lookup(cells, yearly_totals, ["incident_year"], "node").where(
        to_wide_decimal("incidents") * F.col("year_cells")
        >= F.col("year_incidents") * density_factor
    )

    neighbors = explode_to_cells(
        dense_cells.select(*cell_keys, F.col("node").alias("a")),
        _FORWARD_NEIGHBOR_OFFSETS,
    )
    edges = neighbors.join(
        dense_cells.select(*cell_keys, F.col("node").alias("b")), cell_keys
    )
    members = materialize(
        dense_cells.join(
            connected_components(edges.select("a", "b")), "node", "left"
        ).select(
            *cell_keys,
            "incidents",
            "node",
            F.coalesce("component", "node").alias("component")
        )
    )
    regions = members.groupBy("component").agg(
        F.min("node").alias("region_id"),
        F.count("*").alias("region_cells"),
        F.sum("incidents").alias("region_incidents"),
    )
    return lookup(members, regions, ["component"], "node").drop("component", "node")


def grid_hotspot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Gi* z-scores on a 1,000-foot grid for a hot spot map."""
    return score_cells(
        select_clean_incidents(read_incidents(spark, data_dir), *grid_cell(1000))
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's hot spots of any shape on a 500-foot grid, ignoring district boundaries."""
    incidents = read_incidents(spark, data_dir)
    return find_regions(
        select_clean_incidents(incidents, "incident_year", *grid_cell(500))
    )
