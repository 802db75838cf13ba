"""Maps misspelled, unknown and missing offense types to known ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label
from blotter.functions.text import canonical_label
from blotter.operators.joins import LookupTable
from blotter.sources.dataset import read_incidents, read_known_types, read_table

MAX_EDIT_DISTANCE = 2
CODE_LENGTH = 4


def repair_types(
    incidents: DataFrame, known_types: Sequence[str], codes: DataFrame
) -> DataFrame:
    """Return a ``repaired_type`` for each incident whose type does not exactly match a known one.

    ``method`` is the first strategy that succeeds: ``spelling`` (normalize case and whitespace),
    ``nearest`` (fuzzy match within two edits), ``code`` (offense code lookup), or else ``none``.
    """
    valid_types = list(known_types)
    raw_type = F.col("primary_type")
    code = F.col("iucr")
    invalid_df = (
        incidents.where(raw_type.isNull() | ~raw_type.isin(valid_types))
        .select("incident_id", "primary_type", "iucr")
        .distinct()
        .withColumn(
            "iucr", F.lpad(code, F.greatest(F.length(code), F.lit(CODE_LENGTH)), "0")
        )
        .withColumn("tidied", canonical_label(raw_type))
    )
    code_types = LookupTable(
        codes.select("iucr", F.col("primary_type").alias("code")), stored=True
    )
    normalized = F.col("tidied")
    repairs = code_types.join(invalid_df, ["iucr"], "incident_id").withColumns(
        {
            "spelling": F.when(normalized.isin(valid_types), normalized),
            "nearest": F.when(
                ~normalized.isin(valid_types),
                _find_closest_type(normalized, valid_types),
            ),
        }
    )
    methods = {
        name: F.col(name).isNotNull() for name in ("spelling", "nearest", "code")
    }
    return repairs.select(
        "incident_id",
        "primary_type",
        F.coalesce(*methods).alias("repaired_type"),
        F.coalesce(first_matching_label(methods), F.lit("none")).alias("method"),
    )


def repair_primary_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map invalid offense types to known ones so that summaries are not split across variants."""
    known_types = read_known_types(spark, data_dir)
    codes = read_table(spark, data_dir, "offense_codes")
    return repair_types(read_incidents(spark, data_dir), known_types, codes)


def _find_closest_type(label: Column, known_types: list[str]) -> Column:
    def score_match(candidate: Column) -> Column:
        distance = F.levenshtein(label, candidate, MAX_EDIT_DISTANCE)
        return F.when(distance >= 0, F.struct(distance, candidate.alias("type")))

    return F.array_min(
        F.transform(F.lit(known_types).cast("array<string>"), score_match)
    )["type"]
