"""Load incidents into a relational database, or export them as CSV files for bulk import."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.cleaning import clean
from blotter.operators.enrichment import with_target_fields
from blotter.plans.etl.job import from_stored_names, run_job, to_stored_names
from blotter.plans.etl.runs import dataset_job, empty_if_rejected
from blotter.plans.etl.summarize import SUMMARY_SCHEMA, read_summaries
from blotter.preset import TARGET_TABLE
from blotter.sinks.csv_table import CsvTable
from blotter.sinks.jdbc_table import JdbcStore, embedded_database
from blotter.sinks.loading import load
from blotter.sources.dataset import read_loaded_columns
from blotter.workspace import materialize, new_folder_path

DATABASE_URL_SETTING = "spark.blotter.database.url"
DATABASE_SCHEMA_SETTING = "spark.blotter.database.schema"
DATABASE_TABLE_SETTING = "spark.blotter.database.table"

log = logging.getLogger(__name__)


def get_configured_database(spark: SparkSession) -> tuple[JdbcStore, str]:
    """Return the JDBC store and target table name from the ``spark.blotter.database.*`` settings.

    If no URL is set, create an embedded database, which only a local session can use.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    schema = spark.conf.get(DATABASE_SCHEMA_SETTING, "public")
    store = JdbcStore(spark, url, schema) if url else embedded_database(spark, schema)
    return store, spark.conf.get(DATABASE_TABLE_SETTING, TARGET_TABLE)


@empty_if_rejected(SUMMARY_SCHEMA)
def etl_database_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job against :func:`get_configured_database`, and read back its summaries.

    The target is published in one commit, and the three summaries together in another.
    """
    store, target_name = get_configured_database(spark)
    run_job(
        spark, replace(dataset_job(spark, data_dir), target_name=target_name), store
    )
    return read_summaries(store)


def load_database_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean, enriched incidents into :func:`get_configured_database`, and read them back.

    The load is called a second time to confirm that the stored table's shape matches.
    """
    store, target_name = get_configured_database(spark)
    target = store.table(target_name)

    target_df = materialize(_build_target_df(spark, data_dir))
    log.info("load: %s", load(target_df, target))
    log.info("repeated load: %s", load(target_df, target))
    return from_stored_names(target.read())


def export_target_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean, enriched incidents as CSV files, and read them back."""
    csv_table = CsvTable(spark, new_folder_path(spark, "csv-export"))
    csv_table.overwrite(_build_target_df(spark, data_dir))
    return from_stored_names(csv_table.read())


def _build_target_df(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_stored_names(
        with_target_fields(clean(read_loaded_columns(spark, data_dir)))
    )
