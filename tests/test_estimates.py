"""Tests that sketches and samples stay within their documented error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from blotter.plans.estimates.coordinates import PERCENTS, approx_coordinate_quantiles
from blotter.plans.estimates.frequent import (
    approx_frequent_block_offenses,
    find_frequent_values,
)
from blotter.plans.estimates.samples import stratified_sample_by_type
from blotter.session import create_small_df, temporary_settings
from tests.support import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_coordinate_quantiles(spark, data_dir):
    sql = """SELECT district, axis, list(value)
        FROM (SELECT district, latitude, abs(longitude) AS longitude FROM incidents)
        UNPIVOT (value FOR axis IN (latitude, longitude)) WHERE NOT isnan(value) GROUP BY ALL"""
    values_by_group = {
        row[:2]: np.array(row[2]) for row in fetch_sql_rows(data_dir, sql)
    }
    rows = approx_coordinate_quantiles(spark, data_dir).collect()
    assert len(rows) == len(values_by_group) * len(PERCENTS)
    for district, axis, percent, count, estimate in rows:
        values = values_by_group[district, axis]
        assert count == len(values) and estimate in values
        assert 100 * (values < estimate).mean() <= percent + 0.1
        assert 100 * (values <= estimate).mean() >= percent - 0.1


def assert_frequency_estimates_within_bounds(rows, exact_counts, min_share, max_error):
    total = sum(exact_counts.values())
    estimates = {row[:-2]: row.estimated_rows for row in rows}
    assert {row.total_rows for row in rows} == {total}
    assert {
        key for key, count in exact_counts.items() if count >= min_share * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= (min_share - max_error) * total
        assert 0 <= exact_counts[key] - estimate <= max_error * total


def test_frequent_block_offenses(spark, data_dir):
    pairs = fetch_sql_rows(data_dir, "SELECT block, primary_type FROM incidents")
    rows = approx_frequent_block_offenses(spark, data_dir).collect()
    assert_frequency_estimates_within_bounds(
        rows, Counter(pair for pair in pairs if None not in pair), 5e-4, 1e-4
    )


def test_frequent_values_with_far_fewer_counters_than_values(spark):
    values = [(int(value),) for value in np.random.default_rng(6).zipf(1.2, 20_000)]
    df = create_small_df(spark, values, "value bigint")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    ):
        rows = find_frequent_values(
            df, ["value"], min_share=0.03, max_error=0.02
        ).collect()
    assert_frequency_estimates_within_bounds(rows, Counter(values), 0.03, 0.02)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    incidents_df = spark.range(1000).selectExpr(
        "id AS incident_id", "'THEFT' AS primary_type"
    )
    sample = stratified_sample_by_type(incidents_df).collect()
    assert_same_rows(
        stratified_sample_by_type(incidents_df.repartition(5)).collect(), sample
    )
    assert set(stratified_sample_by_type(incidents_df, seed=2).collect()) != set(sample)
