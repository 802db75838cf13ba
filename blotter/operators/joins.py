"""Many-to-one joins that handle heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from blotter.workspace import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
NUM_SALTS = 4096


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``table`` to ``rows``, salting the join keys with a hash of the ``spread_by`` column.

    Each row of ``table`` is replicated only for the salts that occur with its key. This avoids
    inflating rare keys and does not require knowing the hot keys in advance.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


class LookupTable:
    """An eagerly materialized lookup table, broadcast only if its measured size is small enough.

    Set ``stored`` if the table is already materialized, to measure it without writing a copy.
    """

    def __init__(self, table: DataFrame, stored: bool = False):
        size = F.sum(sum(map(_uncompressed_bytes, table.schema)))
        if stored:
            self.table = table
            metrics = table.agg(size.alias("size")).first()
        else:
            self.table, metrics = materialize_with_metrics(table, size=size)
        self.is_small = (metrics["size"] or 0) <= MAX_BROADCAST_BYTES

    def join(
        self, rows: DataFrame, keys: Sequence[str], spread_by: str, how: str = "left"
    ) -> DataFrame:
        """Join the table to ``rows``: broadcast it if small, otherwise use :func:`salted_join`."""
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(keys), how)
        return salted_join(rows, self.table, keys, spread_by, how)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``table`` to ``rows`` through a single-use :class:`LookupTable`."""
    return LookupTable(table).join(rows, keys, spread_by, how)


def _uncompressed_bytes(column: StructField) -> Column:
    match column.dataType:
        case StringType() | BinaryType():
            return F.zeroifnull(F.octet_length(column.name)) + 8
        case ArrayType() | MapType() | StructType():
            return F.zeroifnull(F.octet_length(F.to_json(column.name))) + 8
    return F.lit(8)
