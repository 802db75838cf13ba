"""Monitor the cleaning counters for spikes, which indicate a drop in an export's data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numbers import to_wide_decimal
from blotter.operators.ordered import id_slice, previous, with_running_aggregates
from blotter.sources.dataset import read_table
from blotter.sources.run_log import log_records
from blotter.stages import TRANSFORMATION
from blotter.workspace import materialize

DROPPED_ROW_COUNTERS = ["nulls_dropped", "duplicates_dropped", "out_of_bounds_dropped"]


def find_counter_jumps(lines: DataFrame, threshold_percent: int = 5) -> DataFrame:
    """Return counters more than ``threshold_percent`` above their previous value in the same log."""
    counter_values = materialize(
        log_records(lines, "log_id", "logged_at", "message", *DROPPED_ROW_COUNTERS)
        .where(F.col("message") == f"{TRANSFORMATION} complete")
        .unpivot(
            ["line_id", "log_id", "logged_at"], DROPPED_ROW_COUNTERS, "counter", "value"
        )
        .dropna()
        .distinct()
    )
    lagged_df = with_running_aggregates(
        counter_values,
        ["log_id", "counter"],
        ["line_id"],
        id_slice("line_id"),
        previous_value=previous(F.col("value")),
    )
    return lagged_df.where(
        to_wide_decimal("value") * 100
        > to_wide_decimal("previous_value") * (100 + threshold_percent)
    )


def cleaning_counter_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning counters that rose by over 5% since the installation's previous run."""
    return find_counter_jumps(read_table(spark, data_dir, "run_log"))
