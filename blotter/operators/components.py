"""Connected components by iterative graph contraction.

Randomized selection of representatives follows Bögeholz, Brand and Todor (ICDE 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import LookupTable, lookup
from blotter.operators.kernels import union_sets, coalesce_batches
from blotter.workspace import materialize_with_metrics

# Maximum number of edges a task holds in memory: 32 MB of node ids and hash priorities.
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, the id of one member.

    In each iteration, tasks find the local components of bounded chunks of the graph, and every
    node is merged into a representative from one of its local components. Chunks are id ranges, so
    high-degree nodes and nodes with nearby ids contract immediately. Representatives are chosen
    randomly, so other graphs still shrink by a steady fraction. Iteration stops when the remaining
    edges fit in one chunk. Each iteration is materialized, so losing an executor only requires
    recomputing the current one.
    """
    mappings = []
    while True:
        edges, metrics = materialize_with_metrics(
            edges.where("a <> b"), count=F.count("*")
        )
        if metrics["count"] <= max_task_edges:
            break
        mappings.append(
            LookupTable(
                _choose_representatives(edges, max_task_edges, seed=len(mappings))
            )
        )
        edges = _contract_edges(edges, mappings[-1])

    components = _find_local_components(
        edges.coalesce(1), max_task_edges, seed=len(mappings)
    )
    for mapping in reversed(mappings):
        parent_components = components.withColumnRenamed("node", "leader")
        components = lookup(
            mapping.table, parent_components, ["leader"], "node"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components


def _lot(node: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), node)


def _choose_representatives(
    edges: DataFrame, max_task_edges: int, seed: int
) -> DataFrame:
    partitioned = edges.repartitionByRange(F.least("a", "b"), F.greatest("a", "b"))
    ordered = partitioned.sortWithinPartitions(F.least("a", "b"))
    representative = F.min_by("component", _lot("component", seed)).alias("leader")
    return (
        _find_local_components(ordered, max_task_edges, seed)
        .groupBy("node")
        .agg(representative)
    )


def _contract_edges(edges: DataFrame, mapping: LookupTable) -> DataFrame:
    """Replace endpoints with their representatives, salting by the other endpoint to avoid skew."""
    for endpoint, other in (("a", "b"), ("b", "a")):
        joined = mapping.join(
            edges.withColumn("node", F.col(endpoint)), ["node"], spread_by=other
        )
        edges = joined.withColumnRenamed("leader", f"{endpoint}_leader")
    columns = ("a_leader", "b_leader")
    return edges.select(
        F.least(*columns).alias("a"), F.greatest(*columns).alias("b")
    ).distinct()


def _find_local_components(edges: DataFrame, max_edges: int, seed: int) -> DataFrame:
    """Find components in each chunk of each partition, labeled by the node with the lowest hash."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, max_edges):
            a, b, a_hashes, b_hashes = (column.to_numpy() for column in chunk.columns)
            nodes, index, inverse = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            order = np.r_[a_hashes, b_hashes][index].argsort()
            roots = np.arange(len(nodes))
            union_sets(roots, *order.argsort()[inverse].reshape(2, -1))
            yield pa.record_batch(
                {"node": nodes[order], "component": nodes[order][roots]}
            )

    hashed = edges.select(
        "a", "b", *(_lot(name, seed).alias(f"{name}_lot") for name in "ab")
    )
    return hashed.mapInArrow(label_components, "node bigint, component bigint")
