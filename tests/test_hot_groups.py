"""Tests that skew-handling operators match brute force, even when forced to split groups."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators import ordered, proximity
from blotter.operators.components import connected_components
from blotter.operators.joins import NUM_SALTS, lookup
from blotter.operators.proximity import (
    ProximityConfig,
    count_prior_neighbors,
    link_nearby_incidents,
)
from blotter.operators.quantiles import lower_median, quantile, rank_values
from blotter.plans.changes.history import (
    incident_version_history,
    build_version_history,
)
from blotter.plans.spatial.linked_reports import group_reports
from blotter.session import create_small_df, temporary_settings
from blotter.sources.dataset import read_incidents, read_table
from tests.made_up import incident, make_incident_df
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan


def find_connected_components(edges):
    """Return the connected components as sets of nodes, excluding singletons."""
    components = {}
    for a, b in edges:
        small, large = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return {frozenset(nodes) for nodes in components.values() if len(nodes) > 1}


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable broadcast joins so that every join uses the large-table code path."""
    monkeypatch.setattr("blotter.operators.joins.MAX_BROADCAST_BYTES", -1)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_uses_salted_join_when_too_large_to_broadcast(
    spark, nothing_is_small, how
):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS value")
    salted_df = lookup(skewed_df, lookup_df, ["key"], "id", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(
        salted_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )


def test_running_aggregates_are_independent_of_slicing(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), n, rng.randrange(-50, 50))
        for n in range(300)
    ]
    df = create_small_df(spark, rows, "key string, turn int, value int")
    value = F.col("value")
    aggregates = {
        "previous": ordered.previous(value),
        "following": ordered.following(value),
        "highest": ordered.max_before(F.when(value > 40, value)),
        "running": ordered.sum_before(value),
        "total": ordered.group_sum(value),
    }
    expected = []
    for key, position, current in rows:
        before = [v for k, p, v in rows if k == key and p < position]
        after = [v for k, p, v in rows if k == key and p > position]
        running_max = max((v for v in before if v > 40), default=None)
        lag_and_lead = ([None, *before][-1], [*after, None][0])
        expected.append(
            (
                position,
                *lag_and_lead,
                running_max,
                sum(before),
                sum([*before, current, *after]),
            )
        )

    sliced_df = ordered.with_range_slices(df, ["key", "turn"], "slice")
    for slice_by in (None, F.col("turn"), F.floor(F.col("turn") / 17), F.col("slice")):
        result_df = ordered.with_running_aggregates(
            sliced_df, ["key"], ["turn"], slice_by, **aggregates
        )
        assert_same_rows(result_df.select("turn", *aggregates).collect(), expected)


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(2)
    groups = {
        size: np.round(rng.standard_cauchy(size) * 10)
        for size in (1, 2, 3, 4, 21, 5000)
    }
    rows = [(size, float(value)) for size, values in groups.items() for value in values]
    ranked_df = rank_values(
        create_small_df(spark, [*rows, (1, None)], "key int, x double"), ["key"], "x"
    )
    result_df = ranked_df.groupBy("key").agg(
        lower_median(), quantile(0.5), quantile(0.95), quantile(1)
    )
    expected = [
        (
            size,
            float(np.sort(x)[(size - 1) // 2]),
            *np.quantile(x, [0.5, 0.95, 1]).tolist(),
        )
        for size, x in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("max_task_edges", [0, 100, 10**6])
def test_connected_components_of_path_star_and_random_graphs(spark, max_task_edges):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(1500)] + [(-1, -n) for n in range(1, 1000)]
    edges += [
        (2**40 + rng.randrange(900), 2**40 + rng.randrange(900)) for _ in range(400)
    ] * 2
    edges += [(n, n + 100) for n in range(10_000, 14_000)]
    edges_df = create_small_df(spark, edges, "a bigint, b bigint")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        labels = connected_components(edges_df, max_task_edges).collect()
    members = defaultdict(list)
    for node, component in labels:
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return incidents clustered around a tile corner, their adjacency matrix and hour offsets."""
    rng = np.random.default_rng(4)
    size = 3000
    points = (
        rng.normal(size=(size, 2)) * rng.choice([0, 2, 15, 60], (size, 1))
    ).astype(int) * 120
    points += rng.integers(0, 2, (size, 2))
    hours = rng.integers(0, rng.choice([30, 400], size)) * 12
    types = rng.choice(["THEFT", "ARSON"], size, p=[0.9, 0.1])
    times = [datetime(2020, 3, 1) + timedelta(hours=hour) for hour in hours.tolist()]
    rows = zip(range(size), types.tolist(), times, *points.T.tolist())
    schema = """incident_id bigint, primary_type string, occurred_at timestamp_ntz,
        x_coordinate bigint, y_coordinate bigint"""
    adjacency = ((points[:, None] - points) ** 2).sum(axis=2) <= 600**2
    adjacency &= (types[:, None] == types) & (abs(hours[:, None] - hours) <= 168)
    return create_small_df(spark, rows, schema), adjacency, hours


TASK_SPLIT_CONFIGS = [
    ProximityConfig(),
    ProximityConfig(askers_per_task=150, sites_per_task=200),
]


@pytest.mark.parametrize("nearness", TASK_SPLIT_CONFIGS)
def test_prior_neighbors_match_brute_force_in_dense_cluster(crowd, nearness):
    incidents_df, adjacency, hours = crowd
    expected = []
    for n, is_neighbor in enumerate(adjacency):
        prior_ids = np.flatnonzero(is_neighbor & (hours < hours[n]))
        expected.append(
            (
                n,
                len(prior_ids),
                int(prior_ids[hours[prior_ids].argmax()]) if len(prior_ids) else None,
            )
        )
    assert_same_rows(count_prior_neighbors(incidents_df, nearness).collect(), expected)


@pytest.mark.parametrize("nearness", TASK_SPLIT_CONFIGS)
def test_sparse_edges_preserve_connected_components_in_dense_cluster(crowd, nearness):
    incidents_df, adjacency, _ = crowd
    edges = link_nearby_incidents(incidents_df, nearness).collect()
    assert find_connected_components(edges) == find_connected_components(
        np.argwhere(adjacency).tolist()
    )
    assert len(edges) < adjacency.sum() / 20


def test_shuffled_row_count_scales_linearly_for_hot_block(spark):
    def count_shuffled_rows(size):
        block_df = spark.range(size).selectExpr(
            "id AS incident_id",
            "'THEFT' AS primary_type",
            f"TIMESTAMP_NTZ '2020-03-01' + INTERVAL 14 DAYS * (id / {size}) AS occurred_at",
            "3000 + id % 40 AS x_coordinate",
            "3000L AS y_coordinate",
        )
        config = ProximityConfig(askers_per_task=125, sites_per_task=500)
        return proximity._partition_into_tiles(block_df, config, F.asc("id")).count()

    assert count_shuffled_rows(20_000) < 2.1 * count_shuffled_rows(10_000) < 100_000


def test_version_history_matches_sql_when_incident_is_split_across_tasks(
    spark, awkward_dir
):
    updates_df = read_table(spark, awkward_dir, "incident_updates")
    history_df = build_version_history(
        read_incidents(spark, awkward_dir), updates_df, max_versions_per_task=5
    )
    assert_matches_sql(history_df, incident_version_history, awkward_dir)


def test_linked_groups_with_more_members_than_salts(spark):
    size = 2 * NUM_SALTS
    same_case_rows = [
        incident(n, case_number="SHARED", block=None) for n in range(size)
    ]
    same_time_rows = [incident(size + n) for n in range(size)]
    groups_df = group_reports(make_incident_df(spark, same_case_rows + same_time_rows))
    counts_df = groups_df.groupBy("group_id", "group_size", "case_count").count()
    assert_same_rows(
        counts_df.collect(), [(0, size, 1, size), (size, size, size, size)]
    )
