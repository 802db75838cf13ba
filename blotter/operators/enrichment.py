"""Columns derived from an incident's timestamp and offense type."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label
from blotter.functions.wallclock import day_name, is_weekend
from blotter.preset import DEFAULT_SEVERITY, SEVERITY_TYPES


def severity(
    column: str = "primary_type",
    types: Mapping[str, Sequence[str]] = SEVERITY_TYPES,
    default: str = DEFAULT_SEVERITY,
) -> Column:
    """Map offense types to ``severity`` by exact match. Null or unknown types get ``default``."""
    label = first_matching_label(
        {name: F.col(column).isin(*offenses) for name, offenses in types.items()}
    )
    return F.coalesce(label, F.lit(default)).alias("severity")


def with_severity(df: DataFrame) -> DataFrame:
    """Add the ``severity`` label."""
    return df.withColumn("severity", severity())


def with_calendar_fields(df: DataFrame, column: str = "occurred_at") -> DataFrame:
    """Add ``month``, ``day_name`` and ``hour`` from a timestamp column."""
    timestamp = F.col(column)
    return df.withColumns(
        {
            "month": F.month(timestamp),
            "day_name": day_name(timestamp),
            "hour": F.hour(timestamp),
        }
    )


def with_target_fields(df: DataFrame) -> DataFrame:
    """Add the four derived columns of the target table."""
    return with_severity(with_calendar_fields(df))


def with_time_features(
    df: DataFrame, column: str = "occurred_at", prefix: str = "event_"
) -> DataFrame:
    """Add year, month, weekday, hour and weekend flag columns. Raise if any already exists."""
    timestamp = F.col(column)
    features = {
        f"{prefix}year": F.year(timestamp),
        f"{prefix}month": F.month(timestamp),
        f"{prefix}day_of_week": day_name(timestamp),
        f"{prefix}hour": F.hour(timestamp),
        f"{prefix}is_weekend": is_weekend(timestamp),
    }
    collisions = {name.lower() for name in df.columns} & {
        name.lower() for name in features
    }
    if collisions:
        raise ValueError(
            f"prefix {prefix!r} would overwrite {', '.join(sorted(collisions))}"
        )
    return df.withColumns(features)
