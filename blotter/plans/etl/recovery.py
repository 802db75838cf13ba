"""Crash recovery checks that verify on real storage that an interrupted job can be restarted."""

from contextlib import suppress
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import clean
from blotter.operators.enrichment import with_calendar_fields
from blotter.operators.summaries import SUMMARIES
from blotter.plans.etl.job import run_job
from blotter.plans.etl.runs import dataset_job, empty_if_rejected
from blotter.preset import TARGET_TABLE
from blotter.session import create_small_df
from blotter.sinks.catalog_table import CatalogStore, CatalogTable
from blotter.sinks.file_table import FileStore, FileTable
from blotter.sinks.loading import update_summaries
from blotter.sources.dataset import read_loaded_columns
from blotter.workspace import materialize, temporary_scope

RECOVERY_REPORT_SCHEMA = (
    "attempt int, table_name string, state string, row_count bigint"
)


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing ``except Exception`` handlers and their cleanup."""


class _CrashingFileTable(FileTable):
    def _publish(self, *_):
        raise SimulatedCrash(self.path)


class _CrashingCatalogTable(CatalogTable):
    def _publish(self, *_):
        raise SimulatedCrash(self.name)


@dataclass(frozen=True)
class CrashingStore(FileStore):
    """A store that crashes after writing the ``stop_at`` table's rows, before publishing them."""

    stop_at: str | None = None

    def table(self, name: str, *layout: str | None) -> FileTable:
        table_cls = _CrashingFileTable if name == self.stop_at else FileTable
        return table_cls(self.spark, f"{self.root}/{name}", *layout)


@empty_if_rejected(RECOVERY_REPORT_SCHEMA)
def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the job mid-load, then after its first summary, then run it to completion.

    Returns each table's visible state after each attempt: ``absent``, newly ``written``, or
    ``kept`` from an earlier attempt.
    """
    config = dataset_job(spark, data_dir)
    store = FileStore.fresh(spark, "recovery-drill")
    tables = {name: store.table(name) for name in (config.target_name, *SUMMARIES)}

    observations = []
    for attempt, stop_at in enumerate(
        (config.target_name, "crimes_by_district", None), start=1
    ):
        previous_versions = {name: table.version() for name, table in tables.items()}
        with suppress(SimulatedCrash):
            run_job(spark, config, CrashingStore(spark, store.root, stop_at))
        for name, table in tables.items():
            if table.exists():
                state = (
                    "kept" if table.version() == previous_versions[name] else "written"
                )
                observations.append((attempt, name, state, table.shape().rows))
            else:
                observations.append((attempt, name, "absent", 0))
    return create_small_df(spark, observations, RECOVERY_REPORT_SCHEMA)


@temporary_scope()
def catalog_load_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write to a catalog table with simulated crashes, and report counts after each attempt.

    The snapshot is loaded first. The change feed is appended and then overwrites the table, each
    after an attempt that crashes just before its commit. The committed overwrite crashes before
    updating the summaries, and a final attempt, which loads nothing, detects that they are stale.
    ``incidents`` is the number of incidents each table accounts for.
    """
    store = CatalogStore.fresh(spark, "commit_drill")
    target = store.table(TARGET_TABLE)
    crashing_target = _CrashingCatalogTable(spark, store.database, TARGET_TABLE)
    snapshot = clean(read_loaded_columns(spark, data_dir))
    updates = materialize(
        clean(read_loaded_columns(spark, data_dir, "incident_updates"))
    )

    def overwrite_and_crash() -> None:
        target.overwrite(updates)
        raise SimulatedCrash(target.name)

    load_steps = (
        lambda: target.create(snapshot),
        lambda: crashing_target.append(updates),
        lambda: target.append(updates),
        lambda: crashing_target.overwrite(updates),
        overwrite_and_crash,
        lambda: None,
    )
    observations = []
    for attempt, load_step in enumerate(load_steps, start=1):
        with suppress(SimulatedCrash):
            load_step()
            update_summaries(target, store, with_calendar_fields)
        count_dfs = (
            _get_table_counts(name, store.table(name).read())
            for name in (TARGET_TABLE, *SUMMARIES)
        )
        count_rows = reduce(lambda acc, df: acc.union(df), count_dfs).collect()
        observations += [(attempt, *row) for row in count_rows]
    schema = "attempt int, table_name string, row_count bigint, incidents bigint"
    return create_small_df(spark, observations, schema)


def _get_table_counts(table_name: str, df: DataFrame) -> DataFrame:
    incident_count = F.count("*") if table_name == TARGET_TABLE else F.lit(None)
    if "arrest_count" in df.columns:
        incident_count = F.zeroifnull(F.sum("arrest_count"))
    return df.agg(F.lit(table_name), F.count("*"), incident_count.alias("incidents"))
