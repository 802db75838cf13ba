"""Record linkage for reports of the same event, which whole-row deduplication misses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numbers import floor_div
from blotter.functions.wallclock import epoch_micros, to_micros
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup
from blotter.sources.dataset import read_incidents
from blotter.workspace import materialize


def group_reports(
    incidents: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return each linked incident with its group's lowest id, size and distinct case count.

    Incidents are linked if they share a case number, or share a block and offense code and are at
    most ``max_gap`` apart. Links are transitive, so a few edges per incident are enough to connect
    a group without generating all pairs.
    """
    time = epoch_micros(F.col("occurred_at")).alias("time")
    reports = materialize(
        incidents.select("incident_id", "case_number", "block", "iucr", time).distinct()
    )
    edges = _link_by_case_number(reports).union(
        _link_by_time_proximity(reports, to_micros(max_gap))
    )
    members = materialize(
        connected_components(edges)
        .withColumnRenamed("node", "incident_id")
        .join(reports.select("incident_id", "case_number"), "incident_id")
    )
    groups = members.groupBy("component").agg(
        F.min("incident_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("case_number").alias("case_count"),
    )
    return lookup(members, groups, ["component"], "incident_id").drop(
        "component", "case_number"
    )


def linked_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uncleaned stored incidents that describe the same event and would be double-counted."""
    return group_reports(read_incidents(spark, data_dir))


def _link_by_case_number(reports: DataFrame) -> DataFrame:
    """Build an edge from each report in a multi-report case to the case's lowest incident id."""
    shared_cases = (
        reports.groupBy("case_number")
        .agg(F.min("incident_id").alias("head"), F.count("*").alias("reports"))
        .where("reports > 1")
    )
    return _link_to_first_report(reports, shared_cases, ["case_number"])


def _link_by_time_proximity(reports: DataFrame, max_gap: int) -> DataFrame:
    """Build edges between duplicate reports using time buckets of ``max_gap`` microseconds.

    All reports in a bucket link to its earliest report, which links to the previous bucket's latest
    report if they are within ``max_gap``. To find that report, every row is also replicated into
    the next bucket.
    """
    keys = ["block", "iucr", "slot"]
    time = F.col("time")
    is_replica = F.col("visiting") == 1
    bucket = floor_div(time, max_gap)
    bucket_time = F.when(~is_replica, time)
    prev_bucket_time = F.when(is_replica, time)
    buckets = materialize(
        reports.select(
            "*", F.posexplode(F.array(bucket, bucket + 1)).alias("visiting", "slot")
        )
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count(bucket_time).alias("reports"),
            F.min_by("incident_id", bucket_time).alias("head"),
            F.max_by("incident_id", prev_bucket_time).alias("last_before"),
            (F.min(bucket_time) - F.max(prev_bucket_time) <= max_gap).alias(
                "continues"
            ),
        )
        .where("reports > 1 OR continues")
    )
    intra_bucket_edges = _link_to_first_report(
        reports.withColumn("slot", bucket), buckets.where("reports > 1"), keys
    )
    return intra_bucket_edges.union(
        buckets.where("continues").select("head", "last_before")
    )


def _link_to_first_report(
    reports: DataFrame, groups: DataFrame, keys: list[str]
) -> DataFrame:
    linked = lookup(
        reports, groups.select(*keys, "head"), keys, "incident_id", how="inner"
    )
    return linked.select(F.col("incident_id").alias("a"), F.col("head").alias("b"))
