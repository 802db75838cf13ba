"""Model the probability that an incident ends in an arrest, as a baseline for later years."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.wallclock import day_period
from blotter.operators.cleaning import select_clean_incidents
from blotter.preset import FIRST_DAY, LAST_TRAINING_YEAR
from blotter.session import create_small_df
from blotter.sinks.file_table import FileStore
from blotter.sources.dataset import read_incidents
from blotter.workspace import materialize_with_metrics

CATEGORICAL_FEATURES = [
    "primary_type",
    "iucr",
    "location_description",
    "district",
    "domestic",
    "day_period",
]

_PRIOR_STRENGTH = 3.0
_MIN_PROBABILITY = 1e-6

log = logging.getLogger(__name__)


def build_arrest_features(
    incidents: DataFrame, last_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return labels and features for clean incidents. The trend is capped at ``last_year + 5``."""
    clamped_year = F.least(
        F.greatest("incident_year", F.lit(FIRST_DAY.year)), F.lit(last_year + 5)
    )
    derived_features = {
        "day_period": day_period(F.col("occurred_at")),
        "decades": (clamped_year - last_year) / 10,
    }
    return select_clean_incidents(
        incidents.withColumns(derived_features),
        "arrest",
        *CATEGORICAL_FEATURES,
        "decades",
    )


def train_arrest_model(examples: DataFrame) -> PipelineModel:
    """Fit a ridge logistic regression on hashed categorical features and a yearly trend.

    Identical examples are aggregated into weighted rows, so training iterates over combinations
    rather than incidents. A pseudocount of 0.5 per label keeps the fit finite if one never occurs.
    """
    pseudocounts = create_small_df(
        examples.sparkSession,
        [(False, 0.5), (True, 0.5)],
        "arrest boolean, count double",
    )
    example_counts = examples.groupBy(
        "arrest", *CATEGORICAL_FEATURES, "decades"
    ).count()
    weighted_df, metrics = materialize_with_metrics(
        example_counts.unionByName(pseudocounts, allowMissingColumns=True),
        total=F.sum("count"),
    )
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, "decades"],
        categoricalCols=CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=2**15,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / metrics["total"],
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    training_df = weighted_df.withColumn("label", F.col("arrest").cast("double"))
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def score_arrests(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each incident's ``arrest`` label and its ``probability``, strictly between 0 and 1."""
    raw_probability = vector_to_array("probability")[1]
    bounded_probability = (
        raw_probability * (1 - 2 * _MIN_PROBABILITY) + _MIN_PROBABILITY
    )
    return model.transform(examples).select(
        "incident_id", "arrest", bounded_probability.alias("probability")
    )


def evaluate_predictions(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, computed over 10,000 thresholds, and the mean log loss."""
    arrest = F.col("arrest")
    probability = F.col("probability")
    score_bins = scores.groupBy(F.floor(probability * 10_000).alias("step")).agg(
        F.count_if(arrest).cast("double").alias("yes"),
        F.count_if(~arrest).cast("double").alias("no"),
        F.sum(-F.log(F.when(arrest, probability).otherwise(1 - probability))).alias(
            "loss"
        ),
    )
    negatives_below = F.sum("no").over(Window.orderBy("step")) - F.col("no") / 2
    return score_bins.withColumn("wins", F.col("yes") * negatives_below).agg(
        F.try_divide(F.sum("wins"), F.sum("yes") * F.sum("no")).alias("area_under_roc"),
        (F.sum("loss") / (F.sum("yes") + F.sum("no"))).alias("log_loss"),
    )


def arrest_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the years up to 2020, save the model, and score later years with the saved copy.

    Evaluation metrics for the holdout years are stored alongside the model and logged.
    """
    store = FileStore.fresh(spark, "arrest-model")
    incidents = read_incidents(spark, data_dir)
    is_training = F.col("incident_year") <= LAST_TRAINING_YEAR
    model_path = f"{store.root}/model"
    train_arrest_model(build_arrest_features(incidents.where(is_training))).save(
        model_path
    )

    scores_table = store.table("scores")
    metrics_table = store.table("quality")
    holdout_df = build_arrest_features(incidents.where(~is_training))
    scores_table.overwrite(score_arrests(PipelineModel.load(model_path), holdout_df))
    metrics_table.overwrite(evaluate_predictions(scores_table.read()))
    log.info("arrest model on the later years: %s", metrics_table.read().first())
    return scores_table.read()
