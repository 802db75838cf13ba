"""Reads a CSV export stored as a table of lines, where line 1 of each ``file_id`` is the header.

If a file's first line is missing, the published header is used and a warning is logged.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numbers import floor_div
from blotter.operators.joins import lookup
from blotter.operators.spreading import repartition_if_small
from blotter.schema import FIELDS
from blotter.sources.csv_records import parse_header_layout
from blotter.sources.dataset import read_table
from blotter.workspace import create_temp_folder

PUBLISHED_HEADER = ",".join(field.header for field in FIELDS)
LINES_PER_FILE = 100_000

log = logging.getLogger(__name__)


class RestoredExport(NamedTuple):
    """A folder of CSV files, and whether any record contains an embedded newline."""

    folder: str
    multiline: bool


def extract_raw_records(lines: DataFrame) -> DataFrame:
    """Extract raw records with their ``line_id`` directly from the lines table."""
    files = (
        lines.select("file_id")
        .distinct()
        .join(_get_file_headers(lines), "file_id", "left")
    )
    observation = Observation()
    layouts = files.observe(
        observation, F.count_if(F.isnull("header")).alias("supplied_headers")
    ).select(
        "file_id", parse_header_layout(F.coalesce("header", F.lit(PUBLISHED_HEADER)))
    )
    records = lookup(
        repartition_if_small(_filter_data_lines(lines)), layouts, ["file_id"], "line_id"
    )
    _warn_if_header_missing(observation.get["supplied_headers"])
    return records.select("line_id", F.col("line_text").alias("record"), "layout")


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of the dataset's export."""
    return extract_raw_records(read_table(spark, data_dir, "extract_lines"))


def write_csv_files(
    lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> RestoredExport:
    """Write the export as CSV in parallel, splitting large files into parts with their own header."""
    lines = lines.withColumn("part", floor_div(F.col("line_no"), lines_per_file))
    records = _filter_data_lines(lines).select(
        "file_id", "part", "line_no", "line_text"
    )
    parts = (
        lines.select("file_id", "part")
        .distinct()
        .join(_get_file_headers(lines), "file_id", "left")
    )
    # Only the header ends in CRLF, so a record with identical text is not dropped as a header.
    header = F.concat(F.coalesce("header", F.lit(PUBLISHED_HEADER)), F.lit("\r"))
    # A fallback header gets line number 0.
    headers = parts.select("file_id", "part", F.isnotnull("header").cast("int"), header)
    observation = Observation()
    (
        records.union(headers)
        .repartition("file_id", "part")
        .observe(
            observation,
            F.count_if(F.col("line_text").contains("\n")).alias("line_breaks"),
            F.count_if(F.col("line_no") == 0).alias("supplied_headers"),
        )
        .sortWithinPartitions("file_id", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_id", "part")
        .mode("append")
        .text(folder)
    )
    _warn_if_header_missing(observation.get["supplied_headers"])
    return RestoredExport(folder, observation.get["line_breaks"] > 0)


def restore_export(spark: SparkSession, data_dir: str) -> RestoredExport:
    """Restore the dataset's export as CSV files in a temporary shared folder."""
    return write_csv_files(
        read_table(spark, data_dir, "extract_lines"), create_temp_folder(spark)
    )


def _get_file_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.where(F.col("line_no") == 1)
    return first_lines.groupBy("file_id").agg(
        F.min_by("line_text", "line_id").alias("header")
    )


def _warn_if_header_missing(missing_header_count: int) -> None:
    if missing_header_count:
        log.warning(
            "a file of the export has no header; assuming the published column order"
        )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") > 1) & (F.col("line_text") != ""))
