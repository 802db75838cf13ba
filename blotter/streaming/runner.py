"""Runs streaming queries that write to tables through ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from blotter.session import temporary_settings
from blotter.workspace import cached, temporary_scope

# State grows with the data, so use the RocksDB state store unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and checkpoint location.

    The last batch may be replayed after a restart, so ``apply_batch`` must be idempotent.
    It receives the cached output of ``prepare_batch`` and is skipped when that is empty.
    """

    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    checkpoint: str
    prepare_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with an optional trigger, e.g. ``processingTime="1 minute"``."""
        spark = self.stream.sparkSession
        missing_settings = {
            k: v for k, v in STATE_SETTINGS.items() if spark.conf.get(k, None) is None
        }
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._on_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with temporary_settings(spark, missing_settings):
            return writer.start(checkpointLocation=self.checkpoint)

    def drain(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits state, so it must be fully evaluated exactly once.
        with temporary_scope(), cached(self.prepare_batch(batch)) as prepared_batch:
            if prepared_batch.count():
                self.apply_batch(prepared_batch, batch_id)
