"""Parse log lines into a typed audit table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sinks.file_table import FileStore
from blotter.sinks.tables import Table
from blotter.sources.dataset import read_table
from blotter.sources.run_log import parse_log_lines
from blotter.workspace import materialize


def load_log_lines(lines: DataFrame, audit: Table, quarantine: Table) -> None:
    """Write deduplicated log records to the audit table, and quarantine unparseable lines."""
    is_record = F.col("is_record")
    parsed = parse_log_lines(lines.distinct())
    parsed = materialize(
        parsed.withColumn("line_text", F.when(~is_record, F.col("line_text")))
    )
    audit.overwrite(parsed.where(is_record).drop("line_text", "is_record"))
    quarantine.overwrite(parsed.where(~is_record).select(*lines.columns))


def load_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dataset's log lines, and return the audit table."""
    store = FileStore.fresh(spark, "run-log")
    lines = read_table(spark, data_dir, "run_log")
    load_log_lines(lines, store.table("log_records"), store.table("log_quarantine"))
    return store.table("log_records").read()
