"""Groups near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Distinct fingerprints are compared exactly, one pair of tiles at a time, using XOR and popcount. A
tile holds fingerprints with the same popcount, and tiles whose popcounts differ by more than the
radius are never paired.

Tiling alone would still be quadratic in corpus size, so tiles are built within cells (hash buckets)
of a fixed expected size. Two fingerprints within the radius match on some blocks of bits and
therefore share a cell (Manku, Jain and Das Sarma, WWW 2007), so there are no false negatives.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import split_batches
from blotter.llm.corpus import select_document_bytes, read_corpus
from blotter.operators.components import connected_components
from blotter.operators.joins import LookupTable, salted_join
from blotter.operators.kernels import union_sets
from blotter.workspace import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
SEED = 42
TILE_SIZE = 2048
CELL_SIZE = 16_384

_SHINGLE_BATCH_SIZE = 50_000
_COMPARISON_BATCH_SIZE = 1 << 16


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    tile_size: int = TILE_SIZE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, its group's minimum id.

    Groups are connected components, with an edge between fingerprints that differ in at most
    ``radius`` bits. Fingerprints are deduplicated before comparison. ``tile_size`` and
    ``cell_size`` never affect the result.

    Null, empty and blank texts have fingerprint 0 and are grouped like any other. Rows with a null
    id are dropped. Rows that share an id are all returned, each grouped by its own text. Long texts
    are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct, metrics = materialize_with_metrics(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        count=F.count("*"),
    )
    edges = link_similar_fingerprints(
        distinct, metrics["count"], radius, tile_size, cell_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    members = materialize(components.join(distinct, "fingerprint"))
    min_ids = members.groupBy("component").agg(F.min("first_id").alias("least_id"))
    labeled = salted_join(members, min_ids, ["component"], "fingerprint")
    component_ids = distinct.join(
        labeled.select("fingerprint", "least_id"), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    grouped = salted_join(fingerprints, component_ids, ["fingerprint"], "doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and a signed 64-bit ``fingerprint`` for each row with a non-null id."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            fingerprints = [
                _simhash(data, shingle_words) for data in batch["data"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return select_document_bytes(docs).mapInArrow(
        hash_batches, "doc_id bigint, fingerprint bigint"
    )


def link_similar_fingerprints(
    distinct: DataFrame,
    num_fingerprints: int,
    radius: int,
    tile_size: int,
    cell_size: int,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``."""
    num_cells = max(1, math.ceil(num_fingerprints / cell_size))
    fingerprint = F.col("fingerprint")
    cell_ids = [
        F.pmod(F.xxhash64(fingerprint.bitwiseAND(mask)), F.lit(num_cells))
        + i * num_cells
        for i, mask in enumerate(block_masks(radius, num_cells))
    ]
    bucketed = distinct.select(
        fingerprint,
        F.bit_count(fingerprint).alias("ones"),
        F.explode(F.array(*cell_ids)).alias("cell"),
    )

    # Hash each (cell, popcount) group into evenly sized tiles, however skewed the cell is.
    group_keys = ["cell", "ones"]
    tile_count = F.coalesce("tiles", F.lit(1))
    tiles_per_group = bucketed.groupBy(*group_keys).agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    oversized_groups = LookupTable(tiles_per_group.where("tiles > 1"))
    tiles = materialize(
        oversized_groups.join(bucketed, group_keys, "fingerprint")
        .groupBy(*group_keys, F.pmod(F.hash(fingerprint), tile_count).alias("tile"))
        .agg(F.sort_array(F.collect_list(fingerprint)).alias("prints"))
    )
    probe_tiles = tiles.select(
        "cell",
        F.struct("ones", "tile").alias("origin"),
        F.col("prints").alias("visiting"),
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
    )
    pairs = (
        oversized_groups.join(probe_tiles, group_keys, "origin")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), tile_count - 1)))
        .where(F.col("origin") <= F.struct("ones", "tile"))
        .join(tiles, [*group_keys, "tile"])
        .select("visiting", "prints")
    )
    return pairs.mapInArrow(
        lambda batches: _compare_tiles(batches, radius), "a bigint, b bigint"
    )


def block_masks(radius: int, num_cells: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``radius`` match under at least one.

    The bits are split into ``radius + n`` blocks, so at least ``n`` blocks must match exactly.
    ``n`` is the smallest number of blocks with enough bits to distinguish ``num_cells`` cells.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"radius must lie between 0 and {FINGERPRINT_BITS - 1}")
    if num_cells == 1:
        return [0]
    n = 1
    while radius + n < FINGERPRINT_BITS and FINGERPRINT_BITS * n / (
        radius + n
    ) < math.log2(num_cells):
        n += 1
    boundaries = [
        FINGERPRINT_BITS * block // (radius + n) for block in range(radius + n + 1)
    ]
    blocks = [
        (1 << stop) - (1 << start) for start, stop in itertools.pairwise(boundaries)
    ]
    masks = [sum(subset) for subset in itertools.combinations(blocks, n)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _simhash(data: bytes, shingle_words: int) -> int:
    # On bytes, ``lower`` and ``split`` only handle ASCII letters and ASCII whitespace.
    words = data.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED))
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(
            hashes, "<u8", min(_SHINGLE_BATCH_SIZE, num_shingles - start)
        )
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * votes > num_shingles).tobytes(), "little", signed=True
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [
            _find_spanning_edges(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            for left, right in zip(*batch.columns)
        ]
        yield pa.record_batch(list(np.concatenate(edges, axis=1)), ["a", "b"])


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Compare all pairs across two tiles and return at most one edge per fingerprint."""
    nodes = np.r_[left, right]
    roots = np.arange(len(nodes))
    step = max(1, _COMPARISON_BATCH_SIZE // len(right))
    for start in range(0, len(left), step):
        differences = (left[start : start + step, None] ^ right).view(np.uint64)
        matches = np.flatnonzero(np.bitwise_count(differences) <= radius)
        if len(matches):
            union_sets(
                roots, start + matches // len(right), len(left) + matches % len(right)
            )
    return np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its component at Hamming radius 4."""
    groups = group_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=4, radius=4
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
