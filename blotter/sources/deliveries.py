"""Parse small CSV files from the district desks, each stored in one row's ``file_text`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.csv_text import split_records
from blotter.operators.spreading import repartition_if_small
from blotter.sources.csv_records import parse_header_layout, cast_records


def parse_delivered_records(files_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse all delivered files permissively into typed records.

    Each record includes its ``delivery_id``, a 1-based ``record_no`` that excludes the header, and
    the file-level columns listed in ``extra_cols``.
    """
    file_cols = ("delivery_id", *extra_cols)
    records = (
        files_df.select(*file_cols, split_records(F.col("file_text")).alias("records"))
        .withColumn("layout", parse_header_layout(F.get("records", 0)))
        .select(
            *file_cols,
            "layout",
            F.posexplode_outer("records").alias("record_no", "record")
        )
        .where(F.col("record_no") > 0)
    )
    return cast_records(repartition_if_small(records, files_df))
