"""Increases parallelism for small inputs with expensive per-row processing."""

from pyspark.sql import DataFrame

SMALL_BYTES_PER_CORE = 16 * 1024 * 1024


def repartition_if_small(
    rows: DataFrame, source: DataFrame | None = None, bytes_per_core: int | None = None
) -> DataFrame:
    """Repartition ``rows`` across all cores if its estimated size, or that of ``source``, is small.

    A small table has too few row groups to use every core. Large inputs are not shuffled.
    """
    if rows.isStreaming:
        return rows
    plan = (rows if source is None else source)._jdf.queryExecution().optimizedPlan()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = plan.stats().sizeInBytes() < cores * (
        bytes_per_core or SMALL_BYTES_PER_CORE
    )
    return rows.repartition(cores) if is_small else rows
