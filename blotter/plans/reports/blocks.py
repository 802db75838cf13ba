"""Street blocks with the most incidents, and the intervals between repeat incidents."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.wallclock import epoch_micros, to_micros
from blotter.operators.cleaning import select_clean_incidents
from blotter.operators.ordered import (
    previous,
    with_range_slices,
    with_running_aggregates,
)
from blotter.operators.quantiles import quantile, rank_values
from blotter.sources.dataset import read_incidents

_MICROS_PER_SECOND = to_micros(timedelta(seconds=1))
_MICROS_PER_WEEK = to_micros(timedelta(weeks=1))


def find_top_blocks(incidents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top blocks by count per year and district, with their most common offense."""
    group_keys = ("incident_year", "district")
    block_counts = (
        incidents.groupBy(*group_keys, "block", "primary_type")
        .count()
        .groupBy(*group_keys, "block")
        .agg(
            F.sum("count").alias("incidents"),
            F.min_by("primary_type", F.struct(-F.col("count"), "primary_type")).alias(
                "main_type"
            ),
        )
    )
    # Filtering on the rank lets Spark keep only each task's top N blocks before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("incidents"), "block")
    )
    top_blocks = block_counts.withColumn("position", rank).where(
        F.col("position") <= top_n
    )
    totals = block_counts.groupBy(*group_keys).agg(F.sum("incidents").alias("total"))
    share = (F.col("incidents") / F.col("total")).alias("share")
    return top_blocks.join(totals, list(group_keys)).select(
        *group_keys, "position", "block", "incidents", share, "main_type"
    )


def compute_repeat_intervals(incidents: DataFrame) -> DataFrame:
    """Summarize the gaps between consecutive incidents for each block with at least two.

    Rows are sorted within equal-sized range slices to handle skew, so even a block with a third of
    all rows is spread over many tasks.
    """
    time = F.col("time")
    sort_keys = ["time", "incident_id"]
    times = incidents.withColumn("time", epoch_micros(F.col("occurred_at"))).select(
        "block", *sort_keys
    )
    sliced = with_range_slices(times, ["block", *sort_keys], "slice")
    ordered = with_running_aggregates(
        sliced, ["block"], sort_keys, F.col("slice"), before=previous(time)
    )
    gaps = ordered.withColumn("gap", time - F.col("before"))

    gap = F.col("value")
    return (
        rank_values(gaps, ["block"], "gap")
        .groupBy("block")
        .agg(
            (F.sum("copies") + 1).alias("incidents"),
            F.sum(F.when(gap <= _MICROS_PER_WEEK, F.col("copies")).otherwise(0)).alias(
                "repeats_within_week"
            ),
            (quantile(0.5) / _MICROS_PER_SECOND).alias("median_gap_seconds"),
            (F.max(gap) / _MICROS_PER_SECOND).alias("longest_gap_seconds"),
        )
    )


def top_blocks_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_top_blocks` on the clean incidents, keeping five per year and district."""
    columns = ("incident_year", "district", "block", "primary_type")
    return find_top_blocks(
        select_clean_incidents(read_incidents(spark, data_dir), *columns)
    )


def block_repeat_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intervals between each block's clean incidents to find repeat victimization."""
    return compute_repeat_intervals(
        select_clean_incidents(read_incidents(spark, data_dir), "block", "occurred_at")
    )
