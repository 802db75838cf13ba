"""Ingests CSV export files as they arrive."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import clean
from blotter.operators.enrichment import with_target_fields
from blotter.operators.ranges import in_ranges, compute_covering_ranges
from blotter.preset import TARGET_TABLE
from blotter.schema import LOADED_COLUMNS, TARGET_SCHEMA
from blotter.session import create_small_df
from blotter.sinks.file_table import FileStore
from blotter.sources.csv_files import open_csv
from blotter.sources.csv_records import malformed, cast_records, filter_well_formed
from blotter.sources.dataset import MAX_FILE_AGE_OPTIONS
from blotter.sources.export_lines import restore_export
from blotter.streaming.runner import StreamJob
from blotter.streaming.state import create_if_absent
from blotter.workspace import cached

MAX_FILES_PER_BATCH = 10_000


def export_load_job(
    folder: str, store: FileStore, multiline: bool = False
) -> StreamJob:
    """Build a job that appends each cleaned, enriched row once and quarantines malformed records.

    The stream carries only the paths of new files. Their contents go through the batch reader,
    which splits large files and uses each file's own header. Rows are deduplicated against stored
    rows with the same ids, however late a duplicate arrives. Each batch reads only the years and
    id ranges it covers.
    """
    spark = store.spark
    target = store.table(
        TARGET_TABLE, partition_by="incident_year", sort_by="incident_id"
    )
    create_if_absent(target, create_small_df(spark, [], TARGET_SCHEMA))
    quarantine = store.table("quarantine")

    def load_files(files: DataFrame, batch_id: int) -> None:
        # The batch size is bounded, so collect is safe. Escape paths, as the reader expands globs.
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in files.collect()
        ]
        with cached(cast_records(open_csv(spark, paths, multiline).records)) as typed:
            year = F.col("incident_year")
            malformed_count, *year_bounds = typed.agg(
                F.count("fault"), F.min(year), F.max(year)
            ).first()
            if malformed_count:
                quarantine.append_batch(malformed(typed, "file"), batch_id)
            rows = filter_well_formed(typed)
            id_filter = in_ranges(
                compute_covering_ranges(rows, "incident_id"), "incident_id"
            )
            stored = target.read(where=year.between(*year_bounds) & id_filter)
            existing_rows = stored.join(
                rows.select("incident_id").distinct(), "incident_id", "left_semi"
            )
            new_rows = clean(rows).join(
                existing_rows, list(LOADED_COLUMNS), "left_anti"
            )
            target.append_batch(with_target_fields(new_rows), batch_id)

    new_files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(recursiveFileLookup=True, maxFilesPerTrigger=MAX_FILES_PER_BATCH)
        .options(**MAX_FILE_AGE_OPTIONS)
        .load(folder)
        .select("path")
    )
    return StreamJob(new_files, load_files, f"{target.path}/checkpoint")


def stream_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export's CSV files into a new target table and return it."""
    store = FileStore.fresh(spark, "stream-load")
    folder, multiline = restore_export(spark, data_dir)
    export_load_job(folder, store, multiline).drain()
    return store.table(TARGET_TABLE).read()
