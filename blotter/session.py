"""SparkSession utilities. Jobs run on any session and leave its configuration unchanged."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def local_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    defaults = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master("local[*]").appName("blotter")
    return builder.config(map=defaults | dict(settings or {})).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of report rows or parameters via Arrow, avoiding Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def take_first_row_per_partition(df: DataFrame) -> DataFrame:
    """Limit each partition to one row. Partitions are planned eagerly, using the current settings.

    Spark's ``limit`` is a LocalLimit followed by a GlobalLimit. The DataFrame API does not expose
    LocalLimit, so it is extracted from the plan. An RDD would need a Python worker for every task.
    """
    spark = df.sparkSession
    jsession = df.sparkSession._jsparkSession
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    limited_jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        jsession, local_limit
    )
    jrdd = limited_jdf.queryExecution().toRdd()
    return DataFrame(
        jsession.internalCreateDataFrame(jrdd, limited_jdf.schema(), False), spark
    )
