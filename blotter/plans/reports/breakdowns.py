"""Incident counts by severity, broken down by year and district or by weekday and hour."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.wallclock import DAY_NAMES, day_name
from blotter.operators import summaries
from blotter.operators.cleaning import select_clean_incidents, is_clean
from blotter.operators.enrichment import severity, with_severity
from blotter.preset import DEFAULT_SEVERITY, SEVERITY_TYPES
from blotter.session import create_small_df
from blotter.sources.dataset import read_incidents

CUBE_DIMENSIONS = ("incident_year", "district", "severity")


def compute_cube_totals(incidents: DataFrame) -> DataFrame:
    """Compute totals and exact distinct case counts over a cube of year, district and severity.

    A distinct count inside a cube would shuffle every row eight times. Instead, each case is
    reduced to the set of cube cells it occurs in, and cases with the same set are counted together
    before the rollup. A set is never larger than the cube. Duplicate rows are counted once.
    """
    cell = F.struct(*CUBE_DIMENSIONS).alias("cell")
    additive_counts = (
        incidents.select("incident_id", *CUBE_DIMENSIONS, "arrest", "domestic")
        .distinct()
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.array(cell).alias("cells"),
            F.count("*").alias("incidents"),
            F.count_if("arrest").alias("arrests"),
            F.count_if("domestic").alias("domestic_incidents"),
        )
        .drop(*CUBE_DIMENSIONS)
    )
    case_counts = (
        incidents.groupBy("case_number")
        .agg(F.sort_array(F.collect_set(cell)).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias("cases"))
    )

    def expand_grouping_sets(base_cell: Column) -> Column:
        """Return a cell's eight grouping keys, with each dimension either kept or set to null."""
        choices = (
            (base_cell[name].alias(name), F.lit(None).alias(name))
            for name in CUBE_DIMENSIONS
        )
        return F.array(*itertools.starmap(F.struct, itertools.product(*choices)))

    return (
        additive_counts.unionByName(case_counts, allowMissingColumns=True)
        .select(
            "*",
            F.inline(
                F.array_distinct(F.flatten(F.transform("cells", expand_grouping_sets)))
            ),
        )
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            *(
                F.sum(n).alias(n)
                for n in ("incidents", "cases", "arrests", "domestic_incidents")
            )
        )
    )


def compute_weekly_profile(incidents: DataFrame) -> DataFrame:
    """Compute incident count, share and arrest rate per severity for all 168 hours of the week."""
    zero_rows = itertools.product(
        (*SEVERITY_TYPES, DEFAULT_SEVERITY), DAY_NAMES, range(24), [0], [0]
    )
    zero_counts = create_small_df(
        incidents.sparkSession,
        zero_rows,
        "severity string, day_name string, hour int, incidents bigint, arrests bigint",
    )
    keys = ("severity", "day_name", "hour")
    counts = summaries.to_weighted_counts(incidents).select(*zero_counts.columns)
    share = F.try_divide(
        "incidents", F.sum("incidents").over(Window.partitionBy("severity"))
    )
    return summaries.with_double_percentage(
        summaries.sum_counts(counts.union(zero_counts), *keys).select(
            *keys, "incidents", share.alias("share"), summaries.arrest_percentage()
        )
    )


def severity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube the clean incidents by year, district and severity for dashboards. Null means all."""
    incidents = read_incidents(spark, data_dir)
    return compute_cube_totals(with_severity(incidents.where(is_clean(incidents))))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean incidents by severity, weekday and hour for shift planning."""
    time = F.col("occurred_at")
    columns = (
        severity(),
        day_name(time).alias("day_name"),
        F.hour(time).alias("hour"),
        "arrest",
    )
    return compute_weekly_profile(
        select_clean_incidents(read_incidents(spark, data_dir), *columns)
    )
