"""Intermediate storage that survives executor loss.

All data is written under the shared folder configured in ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from blotter.files import TempDirectory
from blotter.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TempDirectory]] = ContextVar("made_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return context.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for one run's tables."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the current scope or application exits."""
    folder = TempDirectory(spark, get_shared_folder(spark))
    _scoped_temp_folders.get([]).append(folder)
    return folder.path


@contextmanager
def temporary_scope() -> Iterator[None]:
    """Delete the temporary folders created in a block or decorated function when it exits."""
    temp_folders = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage once and read it back, truncating its lineage.

    Unlike a cache, the result survives executor loss. Unlike an RDD checkpoint, it keeps column
    pruning, filter pushdown and reliable size statistics for the planner.
    """
    folder = create_temp_folder(df.sparkSession)
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    materialized = materialize(df.observe(observation, *metric_exprs))
    metric_values = observation.get
    return materialized, {name: metric_values[name] for name in metrics}


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
