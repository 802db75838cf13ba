"""Weighted source mixing, interleaved so that any contiguous range approximates the target weights.

Each source's documents are shuffled and concatenated once per epoch, then split into fixed-size
token blocks. Slot ``i`` of the mix is assigned to the source whose cumulative weight interval
contains the ``i``-th van der Corput point, and a source's ``k``-th slot holds its ``k``-th block.
The first ``2**n`` points are evenly spaced, so each source gets exactly the number of blocks its
target requires.

Running sums are computed per slice, so neither a very large source nor a large number of sources
ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.corpus import WORD_PATTERN, null_to_empty, read_corpus
from blotter.operators.joins import lookup
from blotter.operators.ordered import (
    sum_before,
    with_range_slices,
    with_running_aggregates,
)
from blotter.workspace import materialize, materialize_with_metrics

BLOCK_TOKENS = 2048
MAX_EPOCHS = 3
WEIGHT_CYCLE = (5, 2, 1)


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize the ``doc_id``, ``source`` and ``size`` (word count) of each document.

    Null text has size 0. Rows with a null id are dropped, and the rest are deduplicated by id,
    keeping the row with the most words. Other columns are ignored. Empty input returns no rows and
    produces an empty mix.
    """
    size = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    sizes = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct(size, "source")
    )
    deduplicated = (
        sizes.toDF("doc_id", "row").groupBy("doc_id").agg(F.max("row").alias("row"))
    )
    return materialize(deduplicated.select("doc_id", "row.source", "row.size"))


def assign_cyclic_weights(
    sizes: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code point order, nulls last."""
    sources = _with_source_prefix_sum(
        sizes.select("source").distinct(), F.lit(1), "place"
    )
    weights = F.lit([float(weight) for weight in cycle])
    return sources.select(
        "source", weights[F.col("place") % len(cycle)].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Compute the ``source_size`` and ``target`` token count of each ``source``.

    The token budget is ``budget_ratio`` times the total size. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. Null is treated
    as a regular source. Sources without a positive weight get a target of 0, and multiple weights
    for one source are summed.
    """
    sizes_and_weights = sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources, metrics = materialize_with_metrics(
        sizes_and_weights.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .where(F.col("source_size").isNotNull()),
        total=F.sum("source_size"),
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)

    # Water-filling: raise the tokens per unit of weight until no additional source hits its cap.
    budget = budget_ratio * (metrics["total"] or 0)
    rate = 0.0
    prev_num_capped = -1
    while True:
        is_capped = weight * rate > cap
        num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        rate = (budget - capped_tokens) / uncapped_weight
        prev_num_capped = num_capped
    return sources.select(
        "source", "source_size", F.least(weight * rate, cap).alias("target")
    )


def mix_sources(
    sizes: DataFrame,
    targets: DataFrame,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix, returning one row per document segment in each ``slot``.

    Columns are ``slot``, ``source``, ``offset`` in the block, ``doc_id``, ``epoch``, and the
    segment's ``start`` and ``length`` in the document. Slots increase in mix order but may have
    gaps. Each source contributes its rounded target, and only its last block may be partial. A
    source completes each epoch before starting the next. Documents of size 0 are never sampled.
    The result is deterministic for the given rows and ``seed``.
    """
    # Wrap the source in a struct to get a null-safe join key.
    quotas = targets.withColumn("quota", F.round("target").cast("bigint")).where(
        "quota > 0"
    )
    quotas = quotas.withColumn("key", F.struct("source"))
    slots = _rank_slots(quotas, block_tokens)
    segments = _build_shuffled_blocks(sizes, quotas, block_tokens, seed)
    return segments.join(slots, ["key", "block"]).select(
        "slot", "key.source", "offset", "doc_id", "epoch", "start", "length"
    )


def count_sampled_tokens(
    sizes: DataFrame, targets: DataFrame, mix: DataFrame
) -> DataFrame:
    """Return each document's ``size``, ``source_size``, ``target`` and tokens sampled (``taken``)."""
    keyed_sizes = sizes.withColumn("key", F.struct("source"))
    source_targets = targets.select(
        F.struct("source").alias("key"), "source_size", "target"
    )
    sampled_counts = mix.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return (
        lookup(keyed_sizes, source_targets, ["key"], "doc_id")
        .join(sampled_counts, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )
    )


def van_der_corput(index: Column, bits: int) -> Column:
    """Compute the ``index``-th van der Corput point, scaled by ``2**bits``, using bit reversal."""
    return F.conv(F.reverse(F.lpad(F.bin(index), bits, "0")), 2, 10).cast("bigint")


def _rank_slots(quotas: DataFrame, block_tokens: int) -> DataFrame:
    """Return each used ``slot`` with its source ``key`` and rank within that source (``block``)."""
    num_blocks = F.expr(f"(quota + {block_tokens - 1}) DIV {block_tokens}")
    block_counts = quotas.select("source", "key", num_blocks.alias("blocks"))
    intervals, metrics = materialize_with_metrics(
        _with_source_prefix_sum(block_counts, F.col("blocks"), "low"),
        blocks=F.sum("blocks"),
    )
    bits = max(1, ((metrics["blocks"] or 1) - 1).bit_length())
    # Range-join points to intervals, bucketed by cell. Cells and slot slices span this many bits.
    cell_bits = (bits + 1) // 2
    high = F.col("low") + F.col("blocks") - 1
    cells = intervals.withColumn(
        "cell",
        F.explode(
            F.sequence(F.shiftright("low", cell_bits), F.shiftright(high, cell_bits))
        ),
    )
    points = quotas.sparkSession.range(1 << bits).select(
        F.col("id").alias("slot"), van_der_corput(F.col("id"), bits).alias("point")
    )
    slots = (
        points.withColumn("cell", F.shiftright("point", cell_bits))
        .join(cells, "cell")
        .where(F.col("point").between(F.col("low"), high))
        .select("key", "slot")
    )
    slot_slice = F.shiftright("slot", cell_bits)
    return with_running_aggregates(
        slots, ["key"], ["slot"], slot_slice, block=sum_before(F.lit(1))
    )


def _build_shuffled_blocks(
    sizes: DataFrame, quotas: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Shuffle each source and return the document segments in each ``block``, up to its quota."""
    keyed_sizes = sizes.where("size > 0").select(
        "doc_id", "size", F.struct("source").alias("key")
    )
    slice_counts = keyed_sizes.groupBy("key").agg(
        F.ceil(F.sqrt(F.count("*"))).alias("slices")
    )
    source_params = quotas.join(slice_counts, "key").select(
        "key",
        "quota",
        "slices",
        F.expr("(quota - 1) DIV source_size").alias("last_epoch"),
    )
    doc_epochs = (
        lookup(keyed_sizes, source_params, ["key"], "doc_id", "inner")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
        .withColumn("slice", F.col("epoch") * F.col("slices") + F.pmod("lot", "slices"))
    )
    order_cols = ["slice", "lot", "doc_id"]
    doc_offsets = with_running_aggregates(
        doc_epochs, ["key"], order_cols, F.col("slice"), first=sum_before(F.col("size"))
    )

    doc_start = F.col("first")
    doc_end = F.least(F.col("first") + F.col("size"), "quota")
    block_ids = F.sequence(
        F.floor(doc_start / block_tokens), F.floor((doc_end - 1) / block_tokens)
    )
    block_start = F.col("block") * block_tokens
    segment_start = F.greatest(doc_start, block_start)
    return (
        doc_offsets.where(doc_start < doc_end)
        .withColumn("block", F.explode(block_ids))
        .select(
            "key",
            "block",
            "doc_id",
            "epoch",
            (segment_start - block_start).alias("offset"),
            (segment_start - doc_start).alias("start"),
            (F.least(doc_end, block_start + block_tokens) - segment_start).alias(
                "length"
            ),
        )
    )


def _with_source_prefix_sum(
    sources: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` over sources in code point order, nulls last."""
    order_cols = ["is_null", "source"]
    sliced = with_range_slices(
        sources.withColumn("is_null", F.isnull("source")), order_cols, "range"
    )
    return with_running_aggregates(
        sliced, [], order_cols, F.col("range"), **{output_col: sum_before(value)}
    )


def mix_with_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Run :func:`count_sampled_tokens` on a mix the size of ``docs`` with cyclic weights 5, 2, 1."""
    sizes = document_sizes(docs)
    targets = compute_source_targets(sizes, assign_cyclic_weights(sizes))
    return count_sampled_tokens(sizes, targets, mix_sources(sizes, targets))


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return mix_with_cyclic_weights(read_corpus(spark, data_dir))
