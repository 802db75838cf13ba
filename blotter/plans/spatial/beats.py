"""Assigns incidents to patrol beats with a point-in-polygon join."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label
from blotter.functions.geometry import grid_cell, polygon_contains, polygon_edges
from blotter.functions.numbers import floor_div
from blotter.operators.joins import lookup
from blotter.sources.dataset import read_incidents, read_table


def assign_beats(incidents: DataFrame, beats: DataFrame) -> DataFrame:
    """Assign each incident the beat and district of the polygon that contains its point.

    If several polygons match, the lowest beat is used. ``status`` is ``outside`` if none match;
    otherwise it compares that district with the recorded one: ``supplied`` (none recorded),
    ``match`` or ``mismatch``. A grid index lists the few candidate polygons for each cell, so a
    point is tested only against those.
    """
    polygons = beats.where(
        (F.size("corners") >= 3)
        & F.forall("corners", lambda c: c.x.isNotNull() & c.y.isNotNull())
    )
    cell_size = _compute_cell_size(polygons)
    x = F.col("x_coordinate")
    y = F.col("y_coordinate")
    points = (
        incidents.where(x.isNotNull() & y.isNotNull())
        .select("incident_id", "district", x, y)
        .distinct()
        .select("*", *grid_cell(cell_size))
    )

    def contains_point(polygon: Column) -> Column:
        in_x_range = x.between(polygon["west"], polygon["east"])
        return in_x_range & polygon_contains(polygon["edges"], x, y)

    status_conditions = {
        "outside": F.isnull("home"),
        "supplied": F.isnull("district"),
        "match": F.col("district") == F.col("home.district"),
        "mismatch": F.lit(True),
    }
    return (
        lookup(
            points,
            _index_polygons_by_cell(polygons, cell_size),
            ["cell_x", "cell_y"],
            "incident_id",
        )
        .withColumn("home", F.get(F.filter("outlines", contains_point), 0))
        .select(
            "incident_id",
            F.col("home.beat").alias("located_beat"),
            F.col("home.district").alias("located_district"),
            first_matching_label(status_conditions).alias("status"),
        )
    )


def locate_in_beats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the beat containing each stored incident, to validate or fill in its district."""
    return assign_beats(
        read_incidents(spark, data_dir), read_table(spark, data_dir, "beat_areas")
    )


def _compute_cell_size(polygons: DataFrame) -> int:
    """Return a quarter of the polygons' RMS extent, which keeps the grid index linear in size."""
    extents = (
        F.array_max(f"corners.{axis}") - F.array_min(f"corners.{axis}") for axis in "xy"
    )
    (mean_square,) = polygons.agg(F.avg(F.pow(F.greatest(*extents), 2))).first()
    return max(1, round(math.sqrt(mean_square or 0) / 4))


def _index_polygons_by_cell(polygons: DataFrame, cell_size: int) -> DataFrame:
    """List each cell's polygons in beat order, keeping only edges that overlap its y range."""

    def explode_cell_range(axis: str) -> Column:
        bounds = (F.array_min(f"corners.{axis}"), F.array_max(f"corners.{axis}"))
        return F.explode(F.sequence(*(floor_div(bound, cell_size) for bound in bounds)))

    def overlaps_cell_row(edge: Column) -> Column:
        return F.col("cell_y").between(
            floor_div(edge["y1"], cell_size), floor_div(edge["y2"], cell_size)
        )

    polygon = F.struct(
        "beat",
        "district",
        F.array_min("corners.x").alias("west"),
        F.array_max("corners.x").alias("east"),
        F.filter(polygon_edges(F.col("corners")), overlaps_cell_row).alias("edges"),
    )
    return (
        polygons.withColumn("cell_x", explode_cell_range("x"))
        .withColumn("cell_y", explode_cell_range("y"))
        .groupBy("cell_x", "cell_y")
        .agg(F.sort_array(F.collect_list(polygon)).alias("outlines"))
    )
