"""Spatiotemporal neighbor search for incidents of the same type, without enumerating pairs.

Space and time are partitioned into tiles. Each incident is a *query point* (``asker``) in its own
tile. Incidents with the same location and time are aggregated into one weighted *site*, which is
replicated to every tile within range. Skewed tiles are split into time ranges, and within a task a
quadtree matches whole cells at once, so the cost of a hotspot stays far below quadratic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import floor_div
from blotter.functions.wallclock import epoch_micros, to_micros
from blotter.operators.joins import LookupTable, lookup
from blotter.operators.kernels import TileSearch, union_sets, rebatch_by_group
from blotter.operators.ordered import id_slice, sum_before, with_running_aggregates
from blotter.workspace import materialize, materialize_with_metrics

_TILE_KEYS = ["period", "tile_x", "tile_y", "primary_type"]
_RANGE_KEYS = [*_TILE_KEYS, "range"]
_PARTITION_KEYS = [*_RANGE_KEYS, "asker_share", "site_share"]
# Number of ticks per time window. Time range boundaries are aligned to ticks.
_TICKS_PER_WINDOW = 2**20


@dataclass(frozen=True)
class ProximityConfig:
    """Inclusive distance and time thresholds, and per-task limits on query points and sites."""

    feet: int = 600
    time: timedelta = timedelta(hours=168)
    askers_per_task: int = 125_000
    sites_per_task: int = 500_000

    def __post_init__(self) -> None:
        # Above this distance, a cell and an index no longer fit in a 64-bit quadtree key.
        if not 0 <= self.feet <= 100_000 or self.time <= timedelta(0):
            raise ValueError("nearness needs 0 to 100,000 feet and a positive time")

    @property
    def depth(self) -> int:
        """Number of bits in a tile-local coordinate, including the tile's margins."""
        return (8 * self.feet).bit_length()


def count_prior_neighbors(
    incidents: DataFrame, config: ProximityConfig = ProximityConfig()
) -> DataFrame:
    """Count each incident's strictly earlier neighbors and identify the most recent one.

    Ties on time are broken by the lowest id.
    """
    search_params = (config.feet, to_micros(config.time), config.depth)

    def count_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _PARTITION_KEYS):
            search = TileSearch(batch, _PARTITION_KEYS, *search_params)
            totals, latest_idx = np.zeros((2, len(batch)), np.int64)
            for query_idx, weight, site_idx in search.run(same_time=False):
                np.add.at(totals, query_idx, weight)
                np.maximum.at(latest_idx, query_idx, site_idx)
            result = {"id": search.ids, "count": totals}
            result |= {
                "last_id": search.ids[latest_idx],
                "last_time": search.times[latest_idx],
            }
            yield pa.record_batch(
                {name: values[search.askers] for name, values in result.items()}
            )

    counts = _partition_into_tiles(incidents, config, F.desc("id")).mapInArrow(
        count_neighbors, "id bigint, count bigint, last_id bigint, last_time bigint"
    )
    recency = F.when(
        F.col("count") > 0, F.struct("last_time", F.bitwise_not("last_id"))
    )
    return counts.groupBy(F.col("id").alias("incident_id")).agg(
        F.sum("count").alias("forerunners"),
        F.max_by("last_id", recency).alias("latest_forerunner_id"),
    )


def link_nearby_incidents(
    incidents: DataFrame, config: ProximityConfig = ProximityConfig()
) -> DataFrame:
    """Return edges ``(a, b)`` that preserve the connected components of the neighbor graph.

    Each task reduces its matches to at most one edge per incident.
    """
    search_params = (config.feet, to_micros(config.time), config.depth)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _PARTITION_KEYS):
            search = TileSearch(batch, _PARTITION_KEYS, *search_params)
            ids, node_idx = np.unique(search.ids, return_inverse=True)
            roots = np.arange(len(ids))
            # Sites matched as a group are mutual neighbors, so one edge to the latest is enough.
            for query_idx, _, site_idx in search.run(same_time=True):
                union_sets(roots, node_idx[query_idx], node_idx[site_idx])
            non_root = ids != ids[roots]
            yield pa.record_batch({"a": ids[non_root], "b": ids[roots[non_root]]})

    return _partition_into_tiles(incidents, config, F.asc("id")).mapInArrow(
        build_edges, "a bigint, b bigint"
    )


def _partition_into_tiles(
    incidents: DataFrame, config: ProximityConfig, tiebreaker: Column
) -> DataFrame:
    """Return query points (weight 0) and sites in tile-local coordinates, sorted by shard and time."""
    window_micros = to_micros(config.time)
    tile_size = 2**config.depth - 2 * config.feet
    period_micros = 8 * window_micros
    events, metrics = materialize_with_metrics(
        incidents.select(
            "primary_type",
            F.col("x_coordinate").alias("x"),
            F.col("y_coordinate").alias("y"),
            epoch_micros(F.col("occurred_at")).alias("time"),
            F.col("incident_id").alias("id"),
        ),
        events=F.count("*"),
    )

    def explode_tile_indices(
        column: str, before: int, after: int, length: int
    ) -> Column:
        first, last = (
            floor_div(F.col(column) + offset, length) for offset in (-before, after)
        )
        return F.explode(F.sequence(first, last))

    def assign_tiles(df: DataFrame, feet: int, micros: int) -> DataFrame:
        return (
            df.withColumn("tile_x", explode_tile_indices("x", feet, feet, tile_size))
            .withColumn("tile_y", explode_tile_indices("y", feet, feet, tile_size))
            .withColumn(
                "period", explode_tile_indices("time", 0, micros, period_micros)
            )
        )

    sites = events.groupBy("primary_type", "x", "y", "time").agg(
        F.min("id").alias("id"), F.count("*").alias("weight")
    )
    points = assign_tiles(events.withColumn("weight", F.lit(0)), 0, 0).unionByName(
        assign_tiles(sites, config.feet, window_micros)
    )
    local_coords = {
        axis: F.col(axis) - F.col(f"tile_{axis}") * tile_size + config.feet
        for axis in ("x", "y")
    }
    return (
        _split_skewed_tiles(points.withColumns(local_coords), config, metrics["events"])
        .repartition(*_PARTITION_KEYS)
        .sortWithinPartitions(*_PARTITION_KEYS, "time", tiebreaker, "weight")
    )


def _split_skewed_tiles(
    points: DataFrame, config: ProximityConfig, event_count: int
) -> DataFrame:
    """Assign partition keys so that each (query point, site) pair is compared in only one shard."""
    default_keys = dict.fromkeys(_PARTITION_KEYS[len(_TILE_KEYS) :], F.lit(0))
    if event_count <= min(config.askers_per_task, config.sites_per_task):
        return points.withColumns(default_keys)
    skewed_tiles, metrics = materialize_with_metrics(
        _count_required_shards(points, _TILE_KEYS, config).select(
            *_TILE_KEYS, F.lit(True).alias("crowded")
        ),
        tiles=F.count("*"),
    )
    if not metrics["tiles"]:
        return points.withColumns(default_keys)
    flagged = LookupTable(skewed_tiles, stored=True).join(points, _TILE_KEYS, "id")
    ranges = _split_into_time_ranges(
        materialize(flagged.where("crowded").drop("crowded")), config
    )
    unskewed = (
        flagged.where(F.isnull("crowded")).drop("crowded").withColumns(default_keys)
    )
    return unskewed.unionByName(_split_into_shards(materialize(ranges), config))


def _split_into_time_ranges(points: DataFrame, config: ProximityConfig) -> DataFrame:
    """Assign each query point a time ``range`` and replicate sites to the ranges they can match.

    A site is copied to the range containing its timestamp and the one in which its window expires.
    Its window fully covers the ranges in between, so those get one aggregated row per location.
    """
    window_micros = to_micros(config.time)
    is_site = F.col("weight") > 0
    tick_micros = max(1, window_micros // _TICKS_PER_WINDOW)
    ticks = {
        "first": floor_div(F.col("time"), tick_micros),
        "last": floor_div(
            F.col("time") + F.when(is_site, window_micros).otherwise(0), tick_micros
        ),
    }
    load = F.when(is_site, 1 / config.sites_per_task).otherwise(
        0.5 / config.askers_per_task
    )
    loads = points.withColumn("tick", F.explode(F.array(*ticks.values())))
    loads = loads.groupBy(*_TILE_KEYS, "tick").agg(
        F.ceil(F.sum(load) * 2**30).alias("load")
    )
    loads = with_running_aggregates(
        loads, _TILE_KEYS, ["tick"], id_slice("tick"), before=sum_before(F.col("load"))
    )
    range_lookup = LookupTable(
        loads.select(*_TILE_KEYS, "tick", F.shiftright("before", 30).alias("range"))
    )

    assigned = points
    for bound, tick in ticks.items():
        assigned = range_lookup.join(
            assigned.withColumn("tick", tick), [*_TILE_KEYS, "tick"], "id"
        )
        assigned = assigned.withColumnRenamed("range", bound)
    boundary_ranges = F.explode(F.array_distinct(F.array("first", "last"))).alias(
        "range"
    )
    return assigned.select(*points.columns, boundary_ranges).unionByName(
        _aggregate_spanning_sites(assigned)
    )


def _aggregate_spanning_sites(sites: DataFrame) -> DataFrame:
    """Reduce the sites that span each range to the latest per location, with their total weight."""
    location_keys = [*_TILE_KEYS, "x", "y"]
    recency = F.struct("time", "id")
    start_event = F.struct(
        (F.col("first") + 1).alias("range"), "weight", recency.alias("latest")
    )
    end_event = F.struct(
        F.col("last").alias("range"),
        (-F.col("weight")).alias("weight"),
        recency.alias("latest"),
    )
    window_spec = Window.partitionBy(*location_keys).orderBy("range")
    return (
        sites.where("last > first + 1")
        .select(*location_keys, F.inline(F.array(start_event, end_event)))
        .groupBy(*location_keys, "range")
        .agg(F.sum("weight").alias("change"), F.max("latest").alias("latest"))
        .withColumns(
            {
                "weight": F.sum("change").over(window_spec),
                "latest": F.max("latest").over(window_spec),
                "until": F.lead("range").over(window_spec) - 1,
            }
        )
        .where("weight > 0")
        .withColumn("range", F.explode(F.sequence("range", "until")))
        .select(*location_keys, "latest.*", "weight", "range")
    )


def _count_required_shards(
    points: DataFrame, keys: list[str], config: ProximityConfig
) -> DataFrame:
    is_query = F.col("weight") == 0
    return (
        points.groupBy(*keys)
        .agg(
            F.ceil(F.count_if(is_query) / config.askers_per_task).alias("asker_shares"),
            F.ceil(F.count_if(~is_query) / config.sites_per_task).alias("site_shares"),
        )
        .where("asker_shares > 1 OR site_shares > 1")
    )


def _split_into_shards(points: DataFrame, config: ProximityConfig) -> DataFrame:
    """Salt ranges that are still skewed by too many query points in one tick or too many locations."""
    is_query = F.col("weight") == 0
    shard_counts = _count_required_shards(points, _RANGE_KEYS, config)

    def explode_shard_ids(count_column: str, is_salted: Column) -> Column:
        num_shards = F.greatest(count_column, F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("id"), num_shards))
        return F.explode(
            F.when(is_salted, salt).otherwise(F.sequence(F.lit(0), num_shards - 1))
        )

    return (
        lookup(points, shard_counts, _RANGE_KEYS, "id")
        .withColumn("asker_share", explode_shard_ids("asker_shares", is_query))
        .withColumn("site_share", explode_shard_ids("site_shares", ~is_query))
        .drop("asker_shares", "site_shares")
    )
