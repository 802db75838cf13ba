"""Reconstruct job runs from logs that have no run id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import count_true, first_matching_label
from blotter.operators.ordered import id_slice, max_before, with_running_aggregates
from blotter.sources.dataset import read_table
from blotter.sources.run_log import log_records
from blotter.stages import EXPORT, STAGES, SUMMARY_EXPORT, VALIDATION
from blotter.workspace import materialize


def reconstruct_runs(lines: DataFrame) -> DataFrame:
    """Sessionize each log into one row per run, starting a new run at each validation start.

    ``outcome`` is ``failed``, ``unfinished``, ``loaded``, ``skipped``, or ``silent`` if the run
    finished without logging a load or a skip. Long logs are sorted in slices of line ids.
    """
    fields = ("log_id", "logged_at", "stage", "event", "result", "error")
    start_line_id = F.when(_is_stage_event(VALIDATION, "started"), F.col("line_id"))
    records = with_running_aggregates(
        materialize(log_records(lines, *fields).distinct()),
        ["log_id"],
        ["line_id"],
        id_slice("line_id"),
        earlier_start=max_before(start_line_id),
    )

    stage_completed = {
        stage: F.bool_or(_is_stage_event(stage, "complete")) for stage in STAGES
    }
    first_failure = F.min(
        F.when(F.col("event") == "failed", F.struct("line_id", "stage", "error"))
    )
    export_result = F.min_by(
        "result", F.when(_is_stage_event(EXPORT, "complete"), F.col("line_id"))
    )
    outcome_conditions = {
        "failed": first_failure.isNotNull(),
        "unfinished": ~stage_completed[SUMMARY_EXPORT],
        "loaded": export_result == "exported",
        "skipped": export_result.startswith("skipped"),
    }
    return (
        records.withColumn("first_line_id", F.coalesce(start_line_id, "earlier_start"))
        .where(F.col("first_line_id").isNotNull())
        .groupBy("first_line_id", "log_id")
        .agg(
            F.min_by("logged_at", "line_id").alias("started_at"),
            F.max_by("logged_at", "line_id").alias("ended_at"),
            count_true(stage_completed.values()).alias("stages_completed"),
            F.coalesce(first_matching_label(outcome_conditions), F.lit("silent")).alias(
                "outcome"
            ),
            first_failure["stage"].alias("failed_stage"),
            first_failure["error"].alias("error"),
        )
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each logged run, to detect killed runs and silent no-ops."""
    return reconstruct_runs(read_table(spark, data_dir, "run_log"))


def _is_stage_event(stage: str, event: str) -> Column:
    return F.col("stage").eqNullSafe(stage) & F.col("event").eqNullSafe(event)
