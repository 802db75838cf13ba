"""Individual load steps, each run with the clean stored incidents and a new target table."""

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.cleaning import clean
from blotter.preset import TARGET_TABLE
from blotter.session import create_small_df
from blotter.sinks.file_table import FileStore, FileTable
from blotter.sinks.loading import load
from blotter.sinks.tables import Shape
from blotter.sources.dataset import read_loaded_columns


def create_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the target table from the batch's schema and rows, and return its contents."""
    batch, target = _prepare_batch_and_target(spark, data_dir)
    target.create(batch)
    return target.read()


def bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the batch to an existing, empty target in one commit, and return its contents."""
    batch, target = _prepare_batch_and_target(spark, data_dir)
    target.create(create_small_df(spark, [], batch.schema.toDDL()))
    target.append(batch)
    return target.read()


def target_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the target exists, and its row and column counts, before and after a load."""
    batch, target = _prepare_batch_and_target(spark, data_dir)
    shapes = {"before": target.shape()}
    target.create(batch)
    shapes["after"] = target.shape()
    return create_small_df(
        spark,
        [
            (phase, shape is not None, *(shape or Shape(0, 0)))
            for phase, shape in shapes.items()
        ],
        "moment string, table_exists boolean, row_count bigint, column_count int",
    )


def idempotent_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same load twice, and return each result with the target's row count."""
    batch, target = _prepare_batch_and_target(spark, data_dir)
    results = [
        (load_no, load(batch, target), target.shape().rows) for load_no in (1, 2)
    ]
    return create_small_df(
        spark, results, "load_no int, result string, row_count bigint"
    )


def _prepare_batch_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FileTable]:
    target = FileStore.fresh(spark, "load").table(TARGET_TABLE)
    return clean(read_loaded_columns(spark, data_dir)), target
