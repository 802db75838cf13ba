"""Find heavy hitters in one pass and bounded memory, using mergeable Misra-Gries summaries."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.cleaning import drop_incomplete
from blotter.sources.dataset import read_incidents
from blotter.workspace import materialize_with_metrics


def find_frequent_values(
    df: DataFrame, keys: Sequence[str], min_share: float, max_error: float
) -> DataFrame:
    """Return all keys with at least ``min_share`` of rows, and none below ``min_share - max_error``.

    Rows with a missing key are ignored. ``estimated_rows`` undercounts by less than ``max_error``
    times ``total_rows``. Each task keeps and shuffles only 1/``max_error`` counters.
    """
    keys, capacity = list(keys), math.ceil(1 / max_error)
    weighted_df = drop_incomplete(df.select(*keys)).withColumn(
        "weight", F.lit(1).cast("bigint")
    )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters, row_count = [], 0
        for batch in batches:
            row_count += batch.num_rows
            grouped = pa.Table.from_batches([*counters, batch]).group_by(
                keys, use_threads=False
            )
            sums = grouped.aggregate([("weight", "sum")])
            weights = sums["weight_sum"]
            if len(weights) > capacity:
                weights = pc.subtract(weights, weights.sort("descending")[capacity])
            table = pa.table([*sums.select(keys).columns, weights], batch.schema)
            counters = table.filter(pc.greater(weights, 0)).to_batches()
        if row_count:
            yield from counters
            yield pa.RecordBatch.from_pylist([{"weight": row_count}], batch.schema)

    # The sentinel row with null keys holds the exact row count.
    is_total = F.col(keys[0]).isNull()
    estimates, metrics = materialize_with_metrics(
        weighted_df.mapInArrow(summarize_partition, weighted_df.schema.toNullable())
        .groupBy(*keys)
        .agg(F.sum("weight").alias("estimated_rows")),
        total=F.max(F.when(is_total, F.col("estimated_rows"))),
    )
    total_rows = metrics["total"] or 0
    return estimates.where(
        ~is_total & (F.col("estimated_rows") > (min_share - max_error) * total_rows)
    ).withColumn("total_rows", F.lit(total_rows).cast("bigint"))


def approx_frequent_block_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (block, offense type) pairs with at least 0.05% of the raw rows, to within 0.01%."""
    incidents = read_incidents(spark, data_dir)
    return find_frequent_values(
        incidents, ["block", "primary_type"], min_share=5e-4, max_error=1e-4
    )
