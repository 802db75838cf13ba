"""Hierarchical best-fit bin packing of document pieces into training sequences.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing (Ding et al., ICML 2024). Nearly full bins are final. Underfull bins become the items of
the next round, which uses fewer groups, as in a tree reduction.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import quoted
from blotter.llm.batches import SMALL_ARROW_BATCH_CONF
from blotter.llm.corpus import read_corpus, tokenizer_file
from blotter.llm.tokenizing import tokenize_and_split
from blotter.session import temporary_settings
from blotter.workspace import materialize_with_metrics

SEQUENCE_TOKENS = 4096
ITEMS_PER_GROUP = 16_384
FAN_IN = 8
FILL_THRESHOLD = 0.995
# If the group count cannot shrink, run another round only if the item count fell by this fraction.
MIN_PROGRESS = 0.02


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_items: int = ITEMS_PER_GROUP,
    fill_threshold: float = FILL_THRESHOLD,
) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with these two names are replaced and all others are preserved. Every row is
    assigned, including duplicates and rows with a null id. A null length counts as 0, and ties in
    length are broken by row order. A piece longer than ``capacity`` raises an error. Empty input
    returns no rows.

    Groups are limited to roughly ``group_items`` items. Packing stops after a single-group round,
    or when there are too many underfull bins to reduce the group count and few of them still merge.
    Each round is materialized.
    """
    row = F.struct(*map(quoted, pieces.drop("sequence_id", "offset").columns)).alias(
        "row"
    )
    with temporary_settings(pieces.sparkSession, SMALL_ARROW_BATCH_CONF):
        indexed_pieces, metrics = materialize_with_metrics(
            pieces.select(F.monotonically_increasing_id().alias("item"), row),
            items=F.count("*"),
        )
    num_items = metrics["items"]
    num_groups = max(1, math.ceil(num_items / group_items))
    # Pack using sizes only. The full rows, which may contain tokens, are joined back at the end.
    items = indexed_pieces.select(
        "item", F.zeroifnull("row.length").cast("bigint").alias("size")
    )

    rounds = []
    is_underfull = F.col("fill") < capacity * fill_threshold
    while True:
        packed, metrics = materialize_with_metrics(
            _pack_groups(items, num_groups, capacity, len(rounds)),
            items=F.count_if(is_underfull),
        )
        rounds.append(packed)
        num_underfull = metrics["items"]
        next_num_groups = max(
            math.ceil(num_groups / FAN_IN), math.ceil(num_underfull / group_items)
        )
        if (
            num_groups == 1
            or num_underfull < 2
            or next_num_groups == num_groups
            and num_underfull > (1 - MIN_PROGRESS) * num_items
        ):
            break
        num_groups = next_num_groups
        num_items = num_underfull
        items = packed.where(is_underfull).selectExpr("bin AS item", "fill AS size")

    assignments = rounds.pop()
    for prev_round in reversed(rounds):
        bin_mapping = assignments.selectExpr(
            "item AS bin", "bin AS moved_to", "offset AS moved_by"
        )
        assignments = prev_round.join(bin_mapping, "bin", "left").withColumns(
            {
                "bin": F.coalesce("moved_to", "bin"),
                "offset": F.col("offset") + F.zeroifnull("moved_by"),
            }
        )
    return indexed_pieces.join(assignments, "item").select(
        "row.*", F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(assignments: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        assignments.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item in order to the fullest bin that fits it, and return bins and offsets."""
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    bins, offsets, num_bins = [], [], 0
    for size in sizes:
        if not 0 <= size <= capacity:
            raise ValueError(
                f"a piece of {size} tokens does not fit a sequence of {capacity}"
            )
        best_index = bisect.bisect_left(free_spaces, size)
        if best_index == len(free_spaces):
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[best_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        if not bins_by_free_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
        bins.append(bin_id)
        offsets.append(capacity - free_space)
    return bins, offsets


def _pack_groups(
    items: DataFrame, num_groups: int, capacity: int, round_index: int
) -> DataFrame:
    """Pack each group, adding ``bin``, ``offset`` and, on each bin's first item only, ``fill``."""

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = group["size"].to_numpy()
        bins, offsets = map(np.array, best_fit(sizes.tolist(), capacity))
        fills = np.bincount(bins, sizes).astype(np.int64)[bins]
        is_existing_bin = np.r_[False, bins[1:] <= np.maximum.accumulate(bins)[:-1]]
        # A bin id encodes the round, the group and the bin's index within the group.
        base_bin_id = round_index << 56 | group["group"][0].as_py() << 24
        return (
            group.append_column("bin", pa.array(base_bin_id + bins))
            .append_column("offset", pa.array(offsets))
            .append_column("fill", pa.array(fills, mask=is_existing_bin))
        )

    items = items.withColumn("group", F.pmod(F.xxhash64("item"), num_groups))
    schema = f"{items.schema.toDDL()}, bin bigint, offset bigint, fill bigint"
    return items.groupBy("group").applyInArrow(pack, schema)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces of up to 4096 word-BPE tokens, with ``ids`` and their checksum."""
    path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_and_split(
        docs, path, end_id=1, max_tokens=SEQUENCE_TOKENS, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a packing plan for the corpus that aims to minimize the number of training sequences."""
    return pack_pieces(tokenize_documents(read_corpus(spark, data_dir)).drop("ids"))
