"""Low-cost table reconciliation by checksum, which catches differences that row counts miss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import first_matching_label
from blotter.functions.numbers import to_wide_decimal
from blotter.operators.cleaning import drop_incomplete, keep_inside
from blotter.sources.csv_records import cast_records, filter_well_formed
from blotter.sources.dataset import read_loaded_columns
from blotter.sources.export_lines import read_raw_records


def fingerprint_years(incidents: DataFrame) -> DataFrame:
    """Compute each year's count of distinct clean ``rows`` and an order-independent ``fingerprint``.

    Only a 96-bit hash of each row is shuffled. At that width, a collision is unlikely even with
    10**12 rows.
    """
    columns = incidents.columns
    return (
        keep_inside(drop_incomplete(incidents))
        .select("incident_year", F.xxhash64(*columns).alias("hash"), F.hash(*columns))
        .distinct()
        .groupBy("incident_year")
        .agg(
            F.count("*").alias("rows"),
            F.sum(to_wide_decimal("hash")).alias("fingerprint"),
        )
    )


def reconcile_years(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Return both sides' clean row counts per year, with a status showing if it needs reloading."""
    old = fingerprint_years(stored).toDF(
        "incident_year", "held_rows", "held_fingerprint"
    )
    new = fingerprint_years(export).toDF(
        "incident_year", "export_rows", "export_fingerprint"
    )
    statuses = {
        "only_held": F.isnull("export_rows"),
        "only_exported": F.isnull("held_rows"),
        "count_differs": F.col("held_rows") != F.col("export_rows"),
        "content_differs": F.col("held_fingerprint") != F.col("export_fingerprint"),
        "same": F.lit(True),
    }
    return (
        old.join(new, "incident_year", "full")
        .select(
            "incident_year",
            "held_rows",
            "export_rows",
            first_matching_label(statuses).alias("status"),
        )
        .fillna(0)
    )


def reconcile_export_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored incidents with the export to find the years that need reloading."""
    export = filter_well_formed(cast_records(read_raw_records(spark, data_dir)))
    return reconcile_years(read_loaded_columns(spark, data_dir), export)
