"""Latitude/longitude bounding boxes, plus grids and polygons in planar coordinates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import count_true
from blotter.functions.numbers import floor_div

# Offsets from a grid cell to itself and its eight neighbors.
NEIGHBOR_OFFSETS = tuple((x, y) for x in (-1, 0, 1) for y in (-1, 0, 1))


@dataclass(frozen=True)
class BoundingBox:
    """An inclusive range of latitudes and longitudes.

    Coordinates are 32-bit floats, so the bounds are compared at that precision. Against a 64-bit
    bound, a point stored as exactly 41.6 would fall just outside.
    """

    latitudes: tuple[float, float]
    longitudes: tuple[float, float]
    absolute_longitude: bool = False
    latitude_column: str = "latitude"
    longitude_column: str = "longitude"

    def contains(self) -> Column:
        """Check whether a row is inside the box. Return false if a coordinate is missing."""
        latitude_valid, longitude_valid = (
            value.isNotNull() & in_range for value, in_range in self._axes()
        )
        return latitude_valid & longitude_valid

    def violations(self) -> Column:
        """Count a row's out-of-range coordinates (0 to 2). Missing values are not violations."""
        return count_true(
            value.isNotNull() & ~F.isnan(value) & ~in_range
            for value, in_range in self._axes()
        )

    def _axes(self) -> list[tuple[Column, Column]]:
        latitude = F.col(self.latitude_column).cast("float")
        longitude = F.col(self.longitude_column).cast("float")
        if self.absolute_longitude:
            longitude = F.abs(longitude)
        return [
            (value, value.between(F.lit(low).cast("float"), F.lit(high).cast("float")))
            for value, (low, high) in (
                (latitude, self.latitudes),
                (longitude, self.longitudes),
            )
        ]


def grid_cell(cell_size: int) -> list[Column]:
    """Return a row's ``cell_x`` and ``cell_y`` on a square grid with ``cell_size`` in feet."""
    return [
        floor_div(F.col("x_coordinate"), cell_size).alias("cell_x"),
        floor_div(F.col("y_coordinate"), cell_size).alias("cell_y"),
    ]


def explode_to_cells(cells: DataFrame, offsets: Sequence[tuple[int, int]]) -> DataFrame:
    """Replicate each row to the cells at the given offsets. ``moved`` is false for (0, 0)."""
    offsets_sql = ", ".join(
        f"struct({x} AS _step_x, {y} AS _step_y)" for x, y in offsets
    )
    shifted_columns = {
        f"cell_{axis}": F.col(f"cell_{axis}") + F.col(f"_step_{axis}") for axis in "xy"
    }
    return (
        cells.selectExpr("*", f"inline(array({offsets_sql}))")
        .withColumns(
            shifted_columns | {"moved": F.expr("_step_x <> 0 OR _step_y <> 0")}
        )
        .drop("_step_x", "_step_y")
    )


def polygon_edges(vertices: Column) -> Column:
    """Return a closed polygon's edges as (x1, y1, x2, y2) structs, oriented so that y1 <= y2."""

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = F.get(vertices, (index + 1) % F.size(vertices))
        is_upward = vertex["y"] <= next_vertex["y"]
        low = F.when(is_upward, vertex).otherwise(next_vertex)
        high = F.when(is_upward, next_vertex).otherwise(vertex)
        return F.struct(
            low["x"].alias("x1"),
            low["y"].alias("y1"),
            high["x"].alias("x2"),
            high["y"].alias("y2"),
        )

    return F.transform(vertices, build_edge)


def polygon_contains(edges: Column, x: Column, y: Column) -> Column:
    """Check whether a point is inside or on a polygon (even-odd rule, exact integer arithmetic)."""

    def cross_product(edge: Column) -> Column:
        dx = edge["x2"] - edge["x1"]
        dy = edge["y2"] - edge["y1"]
        return dx * (y - edge["y1"]) - dy * (x - edge["x1"])

    def is_on_edge(edge: Column) -> Column:
        spans_x = x.between(
            F.least(edge["x1"], edge["x2"]), F.greatest(edge["x1"], edge["x2"])
        )
        return y.between(edge["y1"], edge["y2"]) & spans_x & (cross_product(edge) == 0)

    def crosses_ray(edge: Column) -> Column:
        return (edge["y1"] <= y) & (y < edge["y2"]) & (cross_product(edge) > 0)

    return (F.size(F.filter(edges, crosses_ray)) % 2 == 1) | F.exists(edges, is_on_edge)
