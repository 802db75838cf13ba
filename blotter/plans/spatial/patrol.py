"""Places patrol posts at the k-means centroids of each district's incidents."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import to_wide_decimal
from blotter.operators.cleaning import select_clean_incidents
from blotter.session import create_small_df
from blotter.sources.dataset import read_incidents
from blotter.workspace import materialize_with_metrics

_RESULT_SCHEMA = """
    district smallint, centre_no int, centre_x bigint, centre_y bigint,
    incidents bigint, mean_distance_feet double
"""

Point = tuple[int, int]
# (district, centroid number). Districts are 16-bit codes, so the full set of centroids is safe to
# collect and broadcast regardless of the number of incidents.
CentroidKey = tuple[int, int]


class _Cluster(NamedTuple):
    mean: Point
    incidents: int = 0
    mean_distance: float | None = None


def fit_centroids(
    incidents: DataFrame, k: int = 4, max_iterations: int = 10
) -> DataFrame:
    """Run Lloyd's k-means in integer feet for all districts at once over their distinct points.

    Centroids are initialized to each district's first ``k`` distinct points in id order. Ties go to
    the lower-numbered centroid, and the centroid of an empty cluster is left unchanged.
    """
    x = F.col("x_coordinate").alias("x")
    y = F.col("y_coordinate").alias("y")
    points, metrics = materialize_with_metrics(
        incidents.groupBy("district", x, y).agg(
            F.count("*").alias("weight"), F.min("incident_id").alias("first_id")
        ),
        extent=F.max(F.greatest("x", "y")) - F.min(F.least("x", "y")),
    )
    # Compare squared distances exactly, using the cheapest type that will not overflow.
    distance_type = "bigint" if (metrics["extent"] or 0) < 2**31 else "decimal(19,0)"

    centroids = _init_centroids(points, k)
    clusters = _assign_clusters(points, centroids, k, distance_type)
    for _ in range(max_iterations):
        new_centroids = {key: cluster.mean for key, cluster in clusters.items()}
        if new_centroids == centroids:
            break
        centroids = new_centroids
        clusters = _assign_clusters(points, centroids, k, distance_type)

    rows = [
        (*key, *centroids[key], c.incidents, c.mean_distance)
        for key, c in clusters.items()
    ]
    return create_small_df(incidents.sparkSession, rows, _RESULT_SCHEMA)


def patrol_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four patrol post locations per district from the clean stored incidents."""
    columns = ("district", "x_coordinate", "y_coordinate")
    return fit_centroids(
        select_clean_incidents(read_incidents(spark, data_dir), *columns)
    )


def _init_centroids(points: DataFrame, k: int) -> dict[CentroidKey, Point]:
    centroid_no = F.row_number().over(
        Window.partitionBy("district").orderBy("first_id")
    )
    first_points = points.withColumn("number", centroid_no).where(F.col("number") <= k)
    return {
        (row.district, row.number): (row.x, row.y) for row in first_points.collect()
    }


def _assign_clusters(
    points: DataFrame, centroids: dict[CentroidKey, Point], k: int, distance_type: str
) -> dict[CentroidKey, _Cluster]:
    """Assign each point to its district's nearest centroid and return per-cluster statistics."""
    by_district = {}
    for (district, _), centroid in sorted(centroids.items()):
        by_district.setdefault(district, []).append(centroid)
    centroids_df = create_small_df(
        points.sparkSession,
        by_district.items(),
        "district smallint, centres array<array<bigint>>",
    )

    def squared_distance(index: int) -> str:
        dx = f"CAST(x - get(centres, {index})[0] AS {distance_type})"
        dy = f"CAST(y - get(centres, {index})[1] AS {distance_type})"
        return f"{dx} * {dx} + {dy} * {dy}"

    weight = F.col("weight")
    min_sq_distance = F.array_min("squares")
    totals = (
        points.join(F.broadcast(centroids_df), "district")
        .withColumn(
            "squares", F.array(*(F.expr(squared_distance(i)) for i in range(k)))
        )
        .groupBy("district", F.array_position("squares", min_sq_distance))
        .agg(
            F.sum(weight),
            *(
                F.sum(v * weight)
                for v in (
                    to_wide_decimal("x"),
                    to_wide_decimal("y"),
                    F.sqrt(min_sq_distance),
                )
            ),
        )
    )
    return {key: _Cluster(centroid) for key, centroid in centroids.items()} | {
        (district, centroid_no): _Cluster(
            (int(sum_x) // count, int(sum_y) // count), count, sum_distance / count
        )
        for district, centroid_no, count, sum_x, sum_y, sum_distance in totals.collect()
    }
