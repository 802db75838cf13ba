"""Reads the batch job's JSON log lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.csv_text import parse_digits
from blotter.operators.spreading import repartition_if_small
from blotter.stages import COUNTERS, EVENTS, STAGES

# Fields are parsed as variants to distinguish strings from values of the wrong JSON type.
_LINE_SCHEMA = """array<struct<
    time: variant, segment: variant, level: variant, message: variant,
    duration_seconds: variant, details: variant, end_of_line: variant
>>"""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LOG_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into columns and flag valid log records with ``is_record``.

    A log record is exactly one JSON object with a valid time and a string message. Any other field
    of the wrong type becomes null. ``stage`` and ``event`` are set when the message marks the start
    or end of a stage.
    """
    # The JSON parser ignores trailing content after the first value. Wrap the line in an array with
    # a sentinel so that it is accepted only if it contains exactly one object.
    wrapped_json = F.concat(F.lit("["), "line_text", F.lit(', {"end_of_line": true}]'))
    objects = F.col("_objects")
    is_single_object = (F.size(objects) == 2) & F.get(objects, 1)[
        "end_of_line"
    ].isNotNull()
    with_objects = lines.withColumn(
        "_objects", F.from_json(wrapped_json, _LINE_SCHEMA, _STRICT_JSON)
    )
    entries = with_objects.withColumn(
        "_entry", F.when(is_single_object, F.get(objects, 0))
    )

    time = _variant_to_string(F.col("_entry.time"))
    required_fields = F.struct(
        "_entry",
        F.when(time.rlike(_LOG_TIME_PATTERN), time.try_cast("timestamp_ntz")).alias(
            "logged_at"
        ),
        _variant_to_string(F.col("_entry.message")).alias("message"),
    )
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the line.
    parsed = entries.select(*lines.columns, F.inline(F.array(required_fields)))

    message = F.col("message")
    is_stage_event = message.isin(
        [f"{stage} {event}" for stage in STAGES for event in EVENTS]
    )
    event = F.substring_index(message, " ", -1)
    return parsed.select(
        *lines.columns,
        (F.col("logged_at").isNotNull() & message.isNotNull()).alias("is_record"),
        "logged_at",
        _variant_to_string(F.col("_entry.segment")).alias("segment"),
        _variant_to_string(F.col("_entry.level")).alias("level"),
        "message",
        F.when(
            is_stage_event, F.left(message, F.length(message) - F.length(event) - 1)
        ).alias("stage"),
        F.when(is_stage_event, event).alias("event"),
        _variant_to_double(F.col("_entry.duration_seconds")).alias("duration_seconds"),
        *(
            parse_digits(_get_detail_field(name), "bigint").alias(name)
            for name in COUNTERS
        ),
        _get_detail_field("result").alias("result"),
        _get_detail_field("error").alias("error"),
    )


def log_records(lines: DataFrame, *columns: str) -> DataFrame:
    """Return ``line_id`` and the given columns of valid log records, without deduplicating."""
    return (
        parse_log_lines(repartition_if_small(lines))
        .where("is_record")
        .select("line_id", *columns)
    )


def _variant_to_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _variant_to_double(value: Column) -> Column:
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def _get_detail_field(key: str) -> Column:
    return _variant_to_string(
        F.try_variant_get("_entry.details", f"$.{key}", "variant")
    )
