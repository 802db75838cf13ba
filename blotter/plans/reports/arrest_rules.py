"""Mines association rules for conditions with an arrest rate well above the overall rate."""

import itertools
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numbers import to_wide_decimal
from blotter.functions.wallclock import day_period
from blotter.operators.cleaning import select_clean_incidents
from blotter.operators.summaries import aggregate_counts
from blotter.sources.dataset import read_incidents
from blotter.workspace import materialize_with_metrics

RULE_ATTRIBUTES = (
    "primary_type",
    "location_description",
    "district",
    "domestic",
    "day_period",
)


def mine_arrest_rules(
    incidents: DataFrame,
    attributes: Sequence[str] = RULE_ATTRIBUTES,
    max_attributes: int = 3,
    min_arrests: int = 5,
    min_support: Fraction = Fraction(1, 1000),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Return association rules that meet the minimum arrest count, support and lift.

    Thresholds are checked with exact arithmetic. Each rule uses at most ``max_attributes``
    attributes; the rest are null. Candidates come from pre-aggregated counts, not incident rows.
    """
    counts, totals = materialize_with_metrics(
        aggregate_counts(incidents, *attributes),
        incidents=F.sum("incidents"),
        arrests=F.sum("arrests"),
    )
    total_incidents, total_arrests = (
        F.lit(totals[name] or 0) for name in ("incidents", "arrests")
    )
    grouping_sets = [
        list(subset)
        for size in range(1, max_attributes + 1)
        for subset in itertools.combinations(attributes, size)
    ]
    candidate_rules = counts.groupingSets(grouping_sets, *attributes).agg(
        F.sum("incidents").alias("matches"), F.sum("arrests").alias("arrests")
    )

    arrests = to_wide_decimal("arrests")
    matches = to_wide_decimal("matches")
    confidence = F.col("arrests") / F.col("matches")
    return (
        candidate_rules.where(F.col("arrests") >= max(min_arrests, 1))
        .where(
            arrests * min_support.denominator
            >= to_wide_decimal(total_incidents) * min_support.numerator
        )
        .where(
            arrests * total_incidents * min_lift.denominator
            >= matches * total_arrests * min_lift.numerator
        )
        .withColumns(
            {
                "confidence": confidence,
                "lift": confidence * total_incidents / total_arrests,
            }
        )
    )


def arrest_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine arrest rules over offense type, place, district, domestic flag and time of day."""
    period = day_period(F.col("occurred_at"))
    incidents = read_incidents(spark, data_dir).withColumn("day_period", period)
    return mine_arrest_rules(
        select_clean_incidents(incidents, *RULE_ATTRIBUTES, "arrest")
    )
