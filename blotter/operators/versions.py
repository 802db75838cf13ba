"""Incident versioning across snapshot rows and change feed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Nulls sort first, so a version with no timestamp is the oldest, and a snapshot row, which has no
# update_id, precedes updates with the same timestamp. Arrival time does not affect the order.
VERSION_ORDER = ("updated_on", "update_id")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Hot keys are reduced before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(*df.columns)


def snapshot_versions(incidents: DataFrame) -> DataFrame:
    """Convert snapshot rows to the change feed schema: not withdrawn, no update id or arrival time."""
    return incidents.withColumns(
        {
            "update_id": F.lit(None).cast("bigint"),
            "received_at": F.lit(None).cast("timestamp_ntz"),
            "withdrawn": F.lit(False),
        }
    )


def union_versions(
    incidents: DataFrame, updates: DataFrame, *columns: str | Column
) -> DataFrame:
    """Select ``incident_id``, ``VERSION_ORDER`` and ``columns`` from all versions, keeping duplicates."""
    versions = snapshot_versions(incidents).unionByName(updates)
    return versions.select("incident_id", *VERSION_ORDER, *columns)
