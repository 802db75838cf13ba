"""NumPy kernels that Spark tasks run on bounded chunks of data."""

import itertools
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each ``a[i]`` and ``b[i]`` in place (union-find).

    ``roots`` maps each element to the lowest index in its set.
    """
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables, as long as they stay within ``max_rows``."""
    pending = []
    for batch in batches:
        if pending and sum(map(len, pending)) + len(batch) > max_rows:
            yield pa.Table.from_batches(pending)
            pending = []
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def flag_group_starts(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return a mask of rows whose keys differ from the previous row's, omitting the first row."""
    changes = (pc.not_equal(rows[key][1:], rows[key][:-1]) for key in keys)
    return np.logical_or.reduce(
        [change.to_numpy(zero_copy_only=False) for change in changes]
    )


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], min_rows: int = 50_000
) -> Iterator[pa.Table]:
    """Combine batches sorted by ``keys`` into tables that end on group boundaries."""
    pending = []
    for batch in batches:
        if (
            sum(map(len, pending)) >= min_rows
            and (starts := flag_group_starts(batch, keys)).any()
        ):
            boundary = int(starts.argmax()) + 1
            yield pa.Table.from_batches([*pending, batch[:boundary]])
            pending, batch = [], batch[boundary:]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


class Quadtree:
    """A spatial index of weighted points for radius queries restricted to an index range.

    Coordinates must be below ``2**depth``. A cell fully inside the query circle is aggregated using
    binary search and prefix sums, regardless of its point count. Only cells on the circle's
    boundary are subdivided further.
    """

    LEAF_POINTS = 24

    def __init__(self, x: np.ndarray, y: np.ndarray, weights: np.ndarray, depth: int):
        self._points = np.stack([x, y])
        self._weights = weights
        self._depth = depth
        self._levels = {}

    def search(
        self, centres: np.ndarray, radius: int, start: np.ndarray, stop: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find the points in ``start[i]:stop[i]`` within ``radius`` of each ``centres[:, i]``.

        Matches are yielded in groups, as arrays of the query index ``i``, the group's total weight
        and its last point index. Points in a group are also within ``radius`` of each other.
        """
        # Each entry is a (query, cell) pair. A cell is identified by its minimum corner.
        query = np.flatnonzero(stop > start)
        corner = np.zeros((2, len(query)), np.int64)
        for level in range(self._depth, -1, -1):
            if not len(query):
                return
            span = (1 << level) - 1
            offset = centres[:, query] - corner
            overlaps = _within(offset - offset.clip(0, span), radius)
            query, corner, offset = (
                query[overlaps],
                corner[:, overlaps],
                offset[:, overlaps],
            )

            keys, points, prefix_sums = self._level(level)
            low, high = (
                keys.searchsorted(self._key(corner, idx[query]))
                for idx in (start, stop)
            )

            # Emit each small cell that is fully inside the query circle as a single group.
            is_small = 2 * span**2 <= radius**2
            contained = (
                (high > low)
                & is_small
                & _within(np.maximum(offset, span - offset), radius)
            )
            weight = prefix_sums[high[contained]] - prefix_sums[low[contained]]
            yield query[contained], weight, points[high[contained] - 1]

            # In leaf cells, test every point and emit each match as its own group.
            is_leaf = ~contained & (high - low <= self.LEAF_POINTS)
            sizes = (high - low)[is_leaf]
            leaf_query = query[is_leaf].repeat(sizes)
            point = points[
                np.arange(len(leaf_query))
                + (high[is_leaf] - sizes.cumsum()).repeat(sizes)
            ]
            is_match = _within(self._points[:, point] - centres[:, leaf_query], radius)
            yield leaf_query[is_match], self._weights[point[is_match]], point[is_match]

            # Split the remaining cells into quadrants for the next level.
            needs_split = ~contained & ~is_leaf
            quadrants = np.array(
                list(itertools.product((0, (span + 1) // 2), repeat=2))
            ).T
            query = query[needs_split].repeat(4)
            corner = (corner[:, needs_split, None] + quadrants[:, None, :]).reshape(
                2, -1
            )

    def _key(self, corner: np.ndarray, index: np.ndarray) -> np.ndarray:
        return ((corner[0] << self._depth) + corner[1]) * (
            len(self._weights) + 1
        ) + index

    def _level(self, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a level's keys, point indexes and weight prefix sums, sorted by cell and index."""
        if level not in self._levels:
            keys = self._key(
                self._points >> level << level, np.arange(len(self._weights))
            )
            order = keys.argsort()
            self._levels[level] = (
                keys[order],
                order,
                np.r_[0, self._weights[order].cumsum()],
            )
        return self._levels[level]


class TileSearch:
    """Finds the sites near each query row (weight 0). Rows must be sorted by tile and time."""

    ASKERS_AT_ONCE = 8192

    def __init__(
        self, rows: pa.Table, keys: Sequence[str], radius: int, window: int, depth: int
    ):
        self.ids, self.times, x, y, weights = (
            rows[name].to_numpy() for name in ("id", "time", "x", "y", "weight")
        )
        self.askers = np.flatnonzero(weights == 0)
        self._sites = np.flatnonzero(weights)
        self._centres = np.stack([x, y])
        self._tree = Quadtree(
            x[self._sites], y[self._sites], weights[self._sites], depth
        )
        self._tiles = np.r_[0, flag_group_starts(rows, keys).cumsum()]
        self._radius, self._window = radius, window

    def run(
        self, same_time: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of the query row, total weight and last site row for each group of matches.

        A query matches earlier sites within the time window. With ``same_time``, it also matches
        sites with the same timestamp that sort before it.
        """
        unique_times, time_rank = np.unique(self.times, return_inverse=True)
        window_start = unique_times.searchsorted(unique_times - self._window)[time_rank]
        tile_offset = self._tiles * len(unique_times)
        site_keys = (tile_offset + time_rank)[self._sites]
        for batch_start in range(0, len(self.askers), self.ASKERS_AT_ONCE):
            query_rows = self.askers[batch_start : batch_start + self.ASKERS_AT_ONCE]
            start = site_keys.searchsorted(
                tile_offset[query_rows] + window_start[query_rows]
            )
            if same_time:
                stop = self._sites.searchsorted(query_rows)
            else:
                stop = site_keys.searchsorted(
                    tile_offset[query_rows] + time_rank[query_rows]
                )
            matches = self._tree.search(
                self._centres[:, query_rows], self._radius, start, stop
            )
            for query, weight, site in matches:
                yield query_rows[query], weight, self._sites[site]


def _within(offset: np.ndarray, radius: int) -> np.ndarray:
    return offset[0] ** 2 + offset[1] ** 2 <= radius**2
