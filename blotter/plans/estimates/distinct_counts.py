"""Approximate distinct counts of cases and blocks from stored, mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import select_clean_incidents
from blotter.sinks.file_table import FileStore
from blotter.sources.dataset import read_incidents

SKETCHED_COLUMNS = {"cases": "case_number", "blocks": "block"}

# 2**14 registers take 16 KB and give a standard error of 0.8%.
SKETCH_BITS = 14


def build_hll_sketches(incidents: DataFrame) -> DataFrame:
    """Return the exact incident count and the case and block sketches per year and district."""
    # Hash the values first because the sketch would ignore empty strings.
    sketches = (
        F.hll_sketch_agg(F.xxhash64(column), SKETCH_BITS).alias(name)
        for name, column in SKETCHED_COLUMNS.items()
    )
    grouped = incidents.groupBy("incident_year", "district")
    return grouped.agg(F.count("*").alias("incidents"), *sketches)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches into distinct count estimates per year and district, per year, and overall."""
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in SKETCHED_COLUMNS
    )
    rollup = sketches.rollup("incident_year", "district")
    return rollup.agg(F.sum("incidents").alias("incidents"), *estimates)


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches of the clean snapshot incidents, and roll them up."""
    columns = ("incident_year", "district", *SKETCHED_COLUMNS.values())
    table = FileStore.fresh(spark, "sketches").table("distinct_sketches")
    table.overwrite(
        build_hll_sketches(
            select_clean_incidents(read_incidents(spark, data_dir), *columns)
        )
    )
    return roll_up_sketches(table.read())
