"""Deduplication and aggregation helpers for exactly-once stream processing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import create_small_df
from blotter.sinks.file_table import FileTable


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None, order_by: str | None = None
) -> DataFrame:
    """Emit each distinct row once, or the first row per ``keys`` by ``order_by``, with no watermark.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task and keep an arbitrary
    one. Partial aggregation reduces duplicates before the shuffle. Update mode emits every key in a
    batch, and a key is new if its first batch is also its latest. Batches are identified by their
    start timestamps, which Spark checkpoints and reuses on replay.
    """
    keys = list(keys or stream.columns)
    first_values = [
        F.min_by(name, order_by).alias(name)
        for name in stream.columns
        if name not in keys
    ]
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
            *first_values
        )
        .where("_is_new")
        .select(*stream.columns)
    )


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Create an empty batch with the stream's schema, to initialize tables before input arrives."""
    return create_small_df(stream.sparkSession, [], stream.schema.toNullable().toDDL())


def create_if_absent(table: FileTable, initial_rows: DataFrame) -> FileTable:
    """Create the table from ``initial_rows`` unless it already exists from an earlier run."""
    if not table.exists():
        table.create(initial_rows)
    return table


@dataclass(frozen=True)
class RunningTotals:
    """An aggregate table to which each batch is added exactly once.

    ``count`` aggregates a batch into ``keys`` and additive counters. ``finish`` adds columns derived
    from the totals. The table is overwritten on every batch, so key cardinality should be low.
    """

    table: FileTable
    keys: Sequence[str]
    count: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals

    def prepare(self, stream: DataFrame) -> "RunningTotals":
        """Initialize the table from an empty batch if it does not exist."""
        create_if_absent(
            self.table, self.finish(self.count(create_empty_batch(stream)))
        )
        return self

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch's counts to the totals, skipping batches that are already committed."""
        if self.table.has_batch(batch_id):
            return
        counts = self.count(batch)
        sums = (
            F.sum(name).alias(name) for name in counts.columns if name not in self.keys
        )
        totals = self.table.read().select(*counts.columns).union(counts)
        self.table.overwrite(
            self.finish(totals.groupBy(*self.keys).agg(*sums)), batch_id
        )
