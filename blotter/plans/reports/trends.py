"""Yearly and daily incident trends. All windows run over aggregated counts, not incident rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import to_wide_decimal
from blotter.operators.cleaning import select_clean_incidents
from blotter.sources.dataset import read_incidents
from blotter.workspace import materialize_with_metrics


def compute_yearly_trends(incidents: DataFrame) -> DataFrame:
    """Compute each offense type's count, growth and rank for every year from its first to last."""
    type_window = Window.partitionBy("primary_type").orderBy("year")
    year, count = F.col("year"), F.col("count")
    # Fill gaps by expanding each observed year up to, but excluding, the next observed year.
    years = F.explode(F.sequence(year, F.coalesce(F.col("next_year") - 1, year)))
    is_observed_year = F.col("incident_year") == year
    yearly_counts = (
        incidents.groupBy("primary_type", F.col("incident_year").alias("year"))
        .count()
        .withColumn("next_year", F.lead(year).over(type_window))
        .withColumn("incident_year", years)
        .withColumn("incidents", F.when(is_observed_year, count).otherwise(0))
    )

    previous = F.lag("incidents").over(
        Window.partitionBy("primary_type").orderBy("incident_year")
    )
    rank = F.rank().over(
        Window.partitionBy("incident_year").orderBy(F.desc("incidents"))
    )
    return yearly_counts.select(
        "primary_type",
        "incident_year",
        "incidents",
        previous.alias("previous_incidents"),
        F.try_divide(F.col("incidents") - previous, previous).alias("growth"),
        rank.alias("rank_in_year"),
    )


def find_spikes(
    incidents: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_incidents: int = 3,
) -> DataFrame:
    """Find days when the z-score of a district's incident count exceeds ``z_threshold``.

    The baseline is the preceding ``baseline_days`` days, counting days without incidents as 0.
    Days whose baseline would begin before the start of the data are excluded.
    """
    daily_counts, metrics = materialize_with_metrics(
        incidents.groupBy("district", "day").agg(F.count("*").alias("incidents")),
        first_day=F.min(F.unix_date("day")),
    )
    baseline_window = (
        Window.partitionBy("district")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    count = to_wide_decimal("incidents")
    total = F.coalesce(F.sum("incidents").over(baseline_window), F.lit(0))
    sum_squares = F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0))

    # Scale the excess by baseline_days and the variance by its square to compare exact integers.
    excess = count * baseline_days - F.col("total")
    variance = F.col("squares") * baseline_days - to_wide_decimal("total") * F.col(
        "total"
    )
    return (
        daily_counts.withColumns({"total": total, "squares": sum_squares})
        .where(F.col("incidents") >= min_incidents)
        .where(F.unix_date("day") - metrics["first_day"] >= baseline_days)
        .where((excess > 0) & (excess * excess > variance * z_threshold**2))
        .select(
            "district",
            "day",
            "incidents",
            (F.col("total") / baseline_days).alias("baseline_mean"),
            (F.sqrt(variance) / baseline_days).alias("baseline_stddev"),
        )
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year trends in clean incidents for each offense type."""
    incidents = read_incidents(spark, data_dir)
    return compute_yearly_trends(
        select_clean_incidents(incidents, "primary_type", "incident_year")
    )


def district_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily spikes in each district's clean incidents against the preceding four weeks."""
    day = F.col("occurred_at").cast("date").alias("day")
    return find_spikes(
        select_clean_incidents(read_incidents(spark, data_dir), "district", day)
    )
