"""Clusters patrol beats into segments by offense type distribution."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import create_small_df
from blotter.sources.dataset import read_incidents, read_known_types
from blotter.workspace import materialize

_SEEDS = range(1, 21)


def build_beat_profiles(incidents: DataFrame, known_types: Sequence[str]) -> DataFrame:
    """Return each beat's count of known-type ``incidents`` and a ``profile`` of type fractions."""
    counts = (
        incidents.where(
            F.col("beat").isNotNull() & F.col("primary_type").isin(list(known_types))
        )
        .select("incident_id", "beat", "primary_type")
        .distinct()
        .groupBy("beat", "primary_type")
        .count()
    )
    beat_counts = counts.groupBy("beat").agg(
        F.sum("count").alias("incidents"),
        F.map_from_entries(F.collect_list(F.struct("primary_type", "count"))).alias(
            "by_type"
        ),
    )
    profile = F.transform(
        F.lit(list(known_types)).cast("array<string>"),
        lambda name: F.coalesce(F.try_element_at("by_type", name), F.lit(0))
        / F.col("incidents"),
    )
    return beat_counts.select("beat", "incidents", profile.alias("profile"))


def segment_beats(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Run k-means to convergence and return each beat's ``segment`` and centroid ``distance``."""
    profiles = materialize(profiles)
    k = profiles.select("profile").distinct().limit(num_segments).count()
    if k < 2:
        return profiles.selectExpr(
            "beat", "incidents", "1 AS segment", "0D AS distance"
        )

    features_df = profiles.withColumn("features", array_to_vector("profile"))
    model = _fit_without_empty_segments(features_df, k)
    centroids = create_small_df(
        profiles.sparkSession,
        [
            (index, centroid.tolist())
            for index, centroid in enumerate(model.clusterCenters())
        ],
        "prediction int, centre array<double>",
    )
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: F.pow(x - y, 2))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        model.transform(features_df)
        .join(F.broadcast(centroids), "prediction")
        .withColumns({"segment": F.col("prediction") + 1, "distance": distance})
        .select("beat", "incidents", "segment", "distance")
    )


def beat_profile_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the dataset's beats into five segments so that similar beats can be compared."""
    known_types = read_known_types(spark, data_dir)
    return segment_beats(
        build_beat_profiles(read_incidents(spark, data_dir), known_types)
    )


def _fit_without_empty_segments(features_df: DataFrame, k: int) -> KMeansModel:
    for seed in _SEEDS:
        model = KMeans(k=k, seed=seed, tol=1e-12, maxIter=500).fit(features_df)
        if len(model.clusterCenters()) == k and all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"k-means left one of {k} segments empty from every start")
