"""Removes substrings that also occur in an earlier document, using a depth-limited suffix sort.

The sort is a most-significant-digit (MSD) radix sort that stops after ``width`` bytes. Suffixes
still tied at that depth are exactly the duplicate windows: hashes only control partitioning, never
equality. The leading digit is a bucket that depends only on the window's bytes and serves as the
Spark shuffle key. Each bucket is then sorted by the text itself.

Two steps keep buckets small enough for one task. Duplicates found map-side are resolved before the
shuffle, and bucket sizes are computed up front: suffixes in oversized buckets are deferred to the
next round, which uses more of their bytes to assign buckets.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.llm.batches import (
    SMALL_ARROW_BATCH_CONF,
    arrow_schema,
    to_record_batch,
    rows_of,
    split_batches,
)
from blotter.llm.corpus import select_document_bytes, read_corpus
from blotter.llm.suffix_runs import (
    TAG_BITS,
    Runs,
    Spans,
    iter_chunks,
    split_into_runs,
    flag_duplicate_runs,
    serialize_runs,
    find_duplicate_windows,
    deserialize_runs,
)
from blotter.session import temporary_settings
from blotter.workspace import materialize

SUFFIXES_PER_BUCKET = 4_000_000
# The bitmap of oversized buckets uses one bit per bucket, so it never exceeds 32 MB.
MAX_BUCKETS = 1 << 28
# Each shuffle partitions on this many bucket bits, keeping blocks large enough to compress well.
FAN_OUT_BITS = 10

# A row is a block of runs (``places`` is set), a duplicate span, or a deferred run (``data``).
_SHUFFLE_SCHEMA = "bucket bigint, doc_id bigint, start bigint, stop bigint, places binary, data binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, "
    "kept binary, text string"
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_spans(
    docs: DataFrame, width: int = 50, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Remove from ``text`` every ``width``-byte window that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans``, the ``kept`` bytes, and those
    bytes decoded as ``text``, dropping partial characters at span boundaries. All other columns of
    ``docs`` are appended, except those whose names collide with these.

    Matching uses the original texts, whatever their length, and repeats within a document are kept.
    A null text is treated as empty. Rows with a null id are dropped. Rows that share an id count as
    one document: they are not deduplicated against each other, and the spans found for that id are
    removed from each. Empty input returns no rows.
    """
    spans = find_duplicate_spans(docs, width, bucket_suffixes)
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")
    )
    schema = arrow_schema(_RESULT_SCHEMA)
    extra_df = docs.drop(*schema.names)
    # Give passthrough columns safe temporary names, as the originals may contain any character.
    passthrough = extra_df.toDF(
        *(f"carried_{i}" for i in range(len(extra_df.columns)))
    ).schema
    texts = (
        docs.where(F.col("doc_id").isNotNull())
        .select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("binary"), extra_df["*"]
        )
        .toDF("doc_id", "data", *passthrough.names)
    )

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "data"):
            rows = zip(
                batch["doc_id"].to_pylist(),
                batch["data"].to_pylist(),
                _merge_row_spans(batch),
            )
            result = to_record_batch((_remove_spans(*row) for row in rows), schema)
            columns = result.columns + batch.select(passthrough.names).columns
            yield pa.record_batch(columns, schema.names + passthrough.names)

    return (
        texts.join(spans_by_doc, "doc_id", "left")
        .mapInArrow(
            deduplicate_batches,
            StructType([*StructType.fromDDL(_RESULT_SCHEMA), *passthrough]),
        )
        .toDF(*schema.names, *extra_df.columns)
    )


def find_duplicate_spans(
    docs: DataFrame, width: int = 50, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Return the byte ranges ``doc_id, start, stop`` that :func:`remove_duplicate_spans` removes.

    Ranges may overlap. Each round is materialized, so losing an executor only requires recomputing
    part of the current round.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    passages = select_document_bytes(docs).select(
        "doc_id", F.lit(0).alias("start"), "data"
    )
    # Even small inputs get two buckets per partition, up to the fan-out of a single shuffle.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_buckets = min(2 * num_partitions, 1 << FAN_OUT_BITS)
    span_dfs = []
    # The last round only sees copies of single windows, partly deduplicated by the previous round.
    anchor_lengths = (math.ceil(width * 0.27), math.ceil(width * 0.6), width, width)
    for round_number, anchor_bytes in enumerate(anchor_lengths, start=1):
        suffix_count = F.sum(F.greatest(F.octet_length("data") - width + 1, F.lit(0)))
        required_buckets = math.ceil(
            (passages.agg(suffix_count).first()[0] or 0) / bucket_suffixes
        )
        partitioner = _SuffixPartitioner(
            width, anchor_bytes, min(max(required_buckets, min_buckets), MAX_BUCKETS)
        )
        # Use a deterministic order so that a retried task resolves the same duplicates.
        passages = passages.sortWithinPartitions("doc_id", "start")
        oversized_bitmap = np.zeros(partitioner.buckets // 64 + 1, np.int64)
        with temporary_settings(
            docs.sparkSession, SMALL_ARROW_BATCH_CONF | _SHUFFLE_CLEANUP_CONF
        ):
            if required_buckets > 1 and round_number < len(anchor_lengths):
                _mark_oversized_buckets(
                    passages, partitioner, 2 * bucket_suffixes, oversized_bitmap
                )
            result = _sort_suffixes(passages, partitioner, oversized_bitmap)
        span_dfs.append(result.where("data IS NULL").select("doc_id", "start", "stop"))
        if not oversized_bitmap.any():
            break
        passages = result.where("data IS NOT NULL").select("doc_id", "start", "data")
    return _union(span_dfs)


class _SuffixPartitioner(NamedTuple):
    """Assigns the suffixes of ``doc_id, start, data`` passages to buckets."""

    width: int
    anchor_bytes: int
    buckets: int

    def runs(self, batches: Batches) -> Iterator[Runs]:
        for chunk in iter_chunks(batches, self.width):
            yield split_into_runs(chunk, self.width, self.anchor_bytes, self.buckets)


def _mark_oversized_buckets(
    passages: DataFrame, dealing: _SuffixPartitioner, limit: int, bitmap: np.ndarray
) -> None:
    """Set the bit in ``bitmap`` for each bucket that would get more than ``limit`` suffixes."""

    def count_suffixes(batches: Batches) -> Batches:
        for runs in dealing.runs(batches):
            needs_sort = ~flag_duplicate_runs(runs)
            buckets, index = np.unique(
                runs.keys[needs_sort] >> TAG_BITS, return_inverse=True
            )
            suffix_counts = np.bincount(
                index, runs.lengths[needs_sort] - dealing.width + 1
            )
            yield pa.record_batch({"bucket": buckets, "suffixes": suffix_counts})

    sizes = passages.mapInArrow(count_suffixes, "bucket bigint, suffixes double")
    oversized = (
        sizes.groupBy("bucket")
        .agg(F.sum("suffixes").alias("n"))
        .where(F.col("n") > limit)
    )
    bitmap_words = oversized.groupBy(F.expr("bucket DIV 64").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(bucket % 64)))").alias("bits")
    )
    word_indices, bits = (
        column.to_numpy() for column in bitmap_words.toArrow().columns
    )
    bitmap[word_indices] = bits


def _sort_suffixes(
    passages: DataFrame, dealing: _SuffixPartitioner, crowded: np.ndarray
) -> DataFrame:
    """Materialize duplicate spans, plus the deferred runs of oversized buckets with their ``data``.

    If the bucket count requires several shuffles, the buckets are sorted in that many passes. This
    ensures that the shuffle files on disk never hold more than one copy of the runs.
    """
    spark = passages.sparkSession
    schema = arrow_schema(_SHUFFLE_SCHEMA)
    bitmap = spark.sparkContext.broadcast(crowded)
    bits = (dealing.buckets - 1).bit_length() or 1
    shifts = range(0, bits, math.ceil(bits / math.ceil(bits / FAN_OUT_BITS)))[::-1]

    def partition_runs(pass_index: int, batches: Batches) -> Batches:
        for runs in dealing.runs(batches):
            if len(shifts) > 1:
                runs = runs.where((runs.keys >> TAG_BITS) % len(shifts) == pass_index)
            is_duplicate = flag_duplicate_runs(runs)
            buckets = runs.keys >> TAG_BITS
            is_oversized = (bitmap.value[buckets // 64] >> buckets % 64 & 1).astype(
                bool
            )
            yield _to_span_batch(
                _runs_to_spans(runs.where(is_duplicate)).merged(), schema
            )
            deferred = runs.where(is_oversized & ~is_duplicate)
            yield _to_span_batch(_runs_to_spans(deferred), schema, deferred.data)
            yield _to_block_batch(
                runs.where(~is_oversized & ~is_duplicate), shifts[0], schema
            )

    def sort_buckets(batches: Batches) -> Batches:
        for is_block, batch_group in itertools.groupby(
            _split_by_kind(batches), _has_blocks
        ):
            if not is_block:
                yield from batch_group
                continue
            projected = (
                batch.select(["bucket", "places", "data"]) for batch in batch_group
            )
            blocks = itertools.chain.from_iterable(map(rows_of, projected))
            for _, bucket in itertools.groupby(blocks, lambda block: block[0]):
                runs = deserialize_runs(block[1:] for block in bucket)
                for spans in find_duplicate_windows(runs, dealing.width):
                    yield _to_span_batch(spans, schema)

    def run_sort_pass(pass_index: int) -> DataFrame:
        rows = passages.mapInArrow(
            lambda batches: partition_runs(pass_index, batches), _SHUFFLE_SCHEMA
        )
        for shift in shifts[1:]:
            rows = _repartition_blocks(rows, shift, schema)
        result = (
            rows.repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(sort_buckets, _SHUFFLE_SCHEMA)
        )
        return materialize(result.select("doc_id", "start", "stop", "data"))

    return _union(map(run_sort_pass, range(len(shifts))))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda rows, df: rows.union(df), dfs)


def _repartition_blocks(rows: DataFrame, shift: int, schema: pa.Schema) -> DataFrame:
    """Shuffle blocks by the bucket's leading bits, then split them by the next bits."""

    def split_blocks(batches: Batches) -> Batches:
        for batch in _split_by_kind(batches):
            if _has_blocks(batch):
                yield _to_block_batch(
                    deserialize_runs(rows_of(batch.select(["places", "data"]))),
                    shift,
                    schema,
                )
            else:
                yield batch

    return (
        rows.hint("rebalance", "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(split_blocks, _SHUFFLE_SCHEMA)
    )


def _to_block_batch(runs: Runs, shift: int, schema: pa.Schema) -> pa.RecordBatch:
    blocks = serialize_runs(runs, TAG_BITS + shift)
    return to_record_batch(
        ((bucket, None, None, None, *block) for bucket, *block in blocks), schema
    )


def _to_span_batch(
    spans: Spans, schema: pa.Schema, data: pa.Array | None = None
) -> pa.RecordBatch:
    """Build passthrough rows for the shuffle, distributed by document over negative bucket ids."""
    nulls = pa.nulls(len(spans.starts), pa.binary())
    data = nulls if data is None else data.cast(pa.binary())
    return pa.record_batch(
        [~(spans.doc_ids % MAX_BUCKETS), *spans, nulls, data], schema=schema
    )


def _split_by_kind(batches: Batches) -> Batches:
    """Split bucket-sorted batches so that each holds only block rows or only passthrough rows."""
    for batch in split_batches(batches, "data"):
        first_block = batch["places"].null_count
        yield from filter(len, (batch[:first_block], batch[first_block:]))


def _has_blocks(batch: pa.RecordBatch) -> bool:
    return batch["places"].null_count == 0


def _runs_to_spans(runs: Runs) -> Spans:
    return Spans(runs.doc_ids, runs.starts, runs.starts + runs.lengths)


def _merge_row_spans(batch: pa.RecordBatch) -> Iterator[list[tuple[int, int]]]:
    """Merge the overlapping and adjacent spans of each row."""
    span_lists = batch["spans"]
    row_indices = np.arange(len(span_lists)).repeat(
        span_lists.value_lengths().fill_null(0).to_numpy()
    )
    spans = Spans(
        row_indices, *(field.to_numpy() for field in span_lists.flatten().flatten())
    ).merged()
    pairs = list(zip(spans.starts.tolist(), spans.stops.tolist()))
    boundaries = spans.doc_ids.searchsorted(np.arange(len(span_lists) + 1)).tolist()
    return (pairs[a:b] for a, b in itertools.pairwise(boundaries))


def _remove_spans(
    doc_id: int, data: bytes | None, spans: list[tuple[int, int]]
) -> tuple:
    data = data or b""
    spans = [
        (start, min(stop, len(data))) for start, stop in spans if start < len(data)
    ]
    boundaries = [0, *itertools.chain.from_iterable(spans), len(data)]
    kept_bytes = b"".join(data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
    return doc_id, len(data), spans, kept_bytes, kept_bytes.decode(errors="ignore")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte windows; return per-document removal counts and a hash of the kept bytes."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return remove_duplicate_spans(docs, width=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
