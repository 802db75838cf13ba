"""Duration and failure statistics for the job's stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label
from blotter.operators.quantiles import quantile, rank_values
from blotter.sources.dataset import read_table
from blotter.sources.run_log import log_records
from blotter.workspace import materialize

_END_EVENTS = ("worked", "skipped", "failed")


def compute_monthly_stage_stats(lines: DataFrame) -> DataFrame:
    """Return outcome counts and exact duration percentiles per stage and month.

    The percentiles exclude skipped and failed runs.
    """
    keys = ["stage", "month"]
    outcome_conditions = {
        "failed": F.col("event") == "failed",
        "skipped": F.col("result").startswith("skipped"),
        "worked": F.lit(True),
    }
    # Materialize so that the lines are parsed once for both the counts and the percentiles.
    histogram = materialize(
        log_records(lines, "logged_at", "stage", "event", "result", "duration_seconds")
        .where(F.col("event") != "started")
        .withColumns(
            {
                "month": F.trunc("logged_at", "month"),
                "ending": first_matching_label(outcome_conditions),
            }
        )
        .select("line_id", *keys, "ending", "duration_seconds")
        .distinct()
        .groupBy(*keys, "ending", "duration_seconds")
        .count()
    )
    outcome_counts = (
        histogram.groupBy(*keys).pivot("ending", _END_EVENTS).sum("count").fillna(0)
    )
    succeeded_df = histogram.where(F.col("ending") == "worked")
    duration_stats = (
        rank_values(succeeded_df, keys, "duration_seconds", weight=F.col("count"))
        .groupBy(*keys)
        .agg(
            quantile(0.5).alias("median_seconds"),
            quantile(0.95).alias("p95_seconds"),
            F.max("value").alias("max_seconds"),
        )
    )
    return outcome_counts.join(duration_stats, keys, "left")


def stage_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly failures and durations per stage across installations, to spot slowdowns."""
    return compute_monthly_stage_stats(read_table(spark, data_dir, "run_log"))
