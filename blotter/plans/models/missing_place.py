"""Predicts the location description for incidents that are missing one."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.joins import lookup
from blotter.preset import LAST_TRAINING_YEAR
from blotter.sources.dataset import read_incidents
from blotter.workspace import materialize, materialize_with_metrics

FEATURE_COLUMNS = ["primary_type", "domestic", "arrest"]

log = logging.getLogger(__name__)


def predict_places(
    train_df: DataFrame, incidents: DataFrame, prior_weight: float = 50
) -> DataFrame:
    """Add ``suggested_place``, the most probable place given each incident's features.

    Counts for each feature combination are smoothed with ``prior_weight`` pseudocounts from its
    offense type's distribution, so rare combinations shrink toward that prior. Unseen types fall
    back to the most frequent place overall.
    """
    counts = materialize(
        train_df.groupBy(
            *FEATURE_COLUMNS, F.col("location_description").alias("place")
        ).count()
    )
    type_place_count = F.sum("count").over(Window.partitionBy("primary_type", "place"))
    type_count = F.sum("count").over(Window.partitionBy("primary_type"))
    scored = counts.withColumn("prior", prior_weight * type_place_count / type_count)

    by_features = scored.groupBy(*FEATURE_COLUMNS).agg(
        _argmax_place(F.col("count") + F.col("prior")).alias("by_situation")
    )
    by_type = scored.groupBy("primary_type").agg(
        _argmax_place(F.col("prior")).alias("by_type")
    )
    place_counts = counts.groupBy("place").agg(F.sum("count").alias("count"))
    global_mode = place_counts.agg(_argmax_place(F.col("count"))["place"]).scalar()

    prediction = F.coalesce(F.least("by_situation", "by_type")["place"], global_mode)
    return (
        incidents.transform(lookup, by_features, FEATURE_COLUMNS, "incident_id")
        .transform(lookup, by_type, ["primary_type"], "incident_id")
        .select(*incidents.columns, prediction.alias("suggested_place"))
    )


def fill_missing_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labeled incidents through 2020 and predict a place for all remaining incidents.

    Logs the accuracy on labeled incidents from later years.
    """
    place = F.col("location_description")
    is_training = place.isNotNull() & (F.col("incident_year") <= LAST_TRAINING_YEAR)
    incidents = read_incidents(spark, data_dir)
    train_df, inference_df = (
        incidents.where(condition)
        .select("incident_id", place, *FEATURE_COLUMNS)
        .distinct()
        for condition in (is_training, ~is_training)
    )
    predictions, metrics = materialize_with_metrics(
        predict_places(train_df, inference_df).drop(*FEATURE_COLUMNS),
        accuracy=F.avg((place == F.col("suggested_place")).cast("int")),
    )
    log.info("accuracy of suggested places on the later years: %s", metrics["accuracy"])
    return predictions


def _argmax_place(score: Column) -> Column:
    """Aggregate to the highest-scoring place, as a struct that sorts higher scores first."""
    return F.min(F.struct((-score).alias("cost"), "place"))
