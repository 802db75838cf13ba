"""Validate each delivered file separately, so that one bad file does not block the others."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label
from blotter.functions.csv_text import first_record
from blotter.functions.wallclock import wall_clock_literal
from blotter.operators.joins import lookup
from blotter.operators.validation import ValidationThresholds, TypesKnown
from blotter.schema import LOADED_COLUMNS
from blotter.sinks.file_table import FileStore
from blotter.sinks.tables import Table
from blotter.sources.csv_records import parse_header_layout
from blotter.sources.dataset import read_limits, read_table
from blotter.sources.deliveries import parse_delivered_records
from blotter.workspace import materialize


def validate_files(
    files: DataFrame, records: DataFrame, thresholds: ValidationThresholds
) -> DataFrame:
    """Return each delivery's record count and ``verdict``: accepted, or its first failed check."""
    error_conditions = {
        "resent": F.col("is_original").isNull(),
        "missing_column": F.col("lacks_column"),
        "no_records": F.col("records").isNull(),
    }
    has_missing_column = F.array_contains(
        parse_header_layout(first_record(F.col("file_text")))["indexes"], -1
    )
    return (
        files.select("delivery_id", has_missing_column.alias("lacks_column"))
        .join(_deduplicate_deliveries(files), "delivery_id", "left")
        .join(_find_record_errors(records, thresholds), "delivery_id", "left")
        .select(
            "delivery_id",
            F.coalesce("records", F.lit(0)).alias("records"),
            F.coalesce(
                first_matching_label(error_conditions),
                "record_fault",
                F.lit("accepted"),
            ).alias("verdict"),
        )
    )


def stage_or_reject_files(
    files: DataFrame, thresholds: ValidationThresholds, staging: Table, rejected: Table
) -> DataFrame:
    """Stage accepted files' records, store rejected files intact, and return validation results."""
    records = materialize(
        parse_delivered_records(files).drop("record", "unreadable_values")
    )
    results = materialize(validate_files(files, records, thresholds))

    is_accepted = F.col("verdict") == "accepted"
    accepted_ids = results.where(is_accepted).select("delivery_id")
    accepted_records = lookup(
        records, accepted_ids, ["delivery_id"], "record_no", how="inner"
    )
    staging.overwrite(accepted_records.drop("fault"))
    rejected.overwrite(files.join(results.where(~is_accepted), "delivery_id"))
    return results


def delivery_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each delivered file, and return the validation results."""
    store = FileStore.fresh(spark, "file-gate")
    files = read_table(spark, data_dir, "delivery_files")
    thresholds = read_limits(spark, data_dir)
    return stage_or_reject_files(
        files, thresholds, store.table("staging"), store.table("rejected_files")
    )


def _deduplicate_deliveries(files: DataFrame) -> DataFrame:
    """Return the first delivery per content hash. Hashing avoids shuffling the full file text."""
    first_deliveries = files.groupBy(F.sha2("file_text", 256)).agg(
        F.min("delivery_id").alias("delivery_id")
    )
    return first_deliveries.select("delivery_id", F.lit(True).alias("is_original"))


def _find_record_errors(
    records: DataFrame, thresholds: ValidationThresholds
) -> DataFrame:
    record_count = F.count("*")
    in_date_range = F.col("occurred_at").between(
        wall_clock_literal(thresholds.first_day), wall_clock_literal(thresholds.as_of)
    )
    max_null_count = record_count - F.least(*(F.count(name) for name in LOADED_COLUMNS))
    error_conditions = {
        "malformed": F.count("fault") > 0,
        "date_range": ~F.coalesce(F.bool_and(in_date_range), F.lit(False)),
        "bounding_box": ~thresholds.allows_box_violations(
            F.sum(thresholds.box.violations()), record_count
        ),
        "unknown_type": F.bool_or(TypesKnown(thresholds.known_types).is_unknown()),
        "null_rate": ~thresholds.allows_null_rate(max_null_count / record_count),
    }
    return records.groupBy("delivery_id").agg(
        record_count.alias("records"),
        first_matching_label(error_conditions).alias("record_fault"),
    )
