"""Helpers for processing Arrow record batches in Spark's Python workers."""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 2 * 1024 * 1024
# Each task holds several off-heap copies of its current batch, in the JVM and in Python.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def cache_per_worker(spark: SparkSession, factory: Callable, *args: object) -> Callable:
    """Return a getter for use in tasks that computes ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so their size must be bounded.
    """
    broadcast = spark.sparkContext.broadcast({"model": args})

    def get_or_create() -> object:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["model"])
        return broadcast.value["built"]

    return get_or_create


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` in ``column``, plus one final value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        for start, stop in find_equal_runs((sizes.cumsum() - sizes) // max_bytes):
            yield batch[start:stop]


def chunk_by_size(
    items: Iterable, size_fn: Callable, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[list]:
    """Group items into chunks, ending each once its size reaches or exceeds ``max_bytes``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= max_bytes:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples."""
    return zip(*(column.to_pylist() for column in batch.columns))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Driver only, since it needs the Spark session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from row tuples."""
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and stop indices of each run of equal values."""
    return itertools.pairwise([*np.flatnonzero(changes(values)).tolist(), len(values)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    return (starts - lengths.cumsum() + lengths).repeat(lengths) + np.arange(
        lengths.sum()
    )
