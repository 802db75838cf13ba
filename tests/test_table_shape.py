"""A table's shape is computed from Parquet footers and matches the result of reading it."""

from pathlib import Path

import pytest

from blotter.sinks import file_table
from blotter.sinks.csv_table import CsvTable
from blotter.sinks.tables import Shape
from tests.made_up import incident, make_loaded_df
from tests.support import get_physical_plan

EDGE_CASE_ROWS = [
    incident(1),
    incident(1),
    incident(1, block=None),
    incident(2, block="A/B: 5%\nC"),
]


def test_shape_with_few_files_runs_no_spark_job(spark, store, monkeypatch):
    input_df = spark.range(1000, numPartitions=3)
    store.table("numbers").create(input_df)
    monkeypatch.setattr(
        type(input_df), "count", lambda _: pytest.fail("a job counted the rows")
    )
    assert store.table("numbers").shape() == (1000, 1)


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_shape_with_many_files_uses_aggregate_pushdown(
    spark, store, monkeypatch, partition_by
):
    input_df = spark.range(1000, numPartitions=40).selectExpr("id", "id % 40 AS part")
    table = store.table("numbers", partition_by)
    plans = []
    table.create(input_df)

    def spy_count(df):
        count_df = df.groupBy().count()
        plans.append(get_physical_plan(count_df))
        return count_df.first()[0]

    monkeypatch.setattr(type(input_df), "count", spy_count)
    original_conf = spark.conf.getAll
    assert table.shape() == (1000, 2)
    assert "PushedAggregation: [COUNT(*)]" in plans[0]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("max_footers", [0, 32])
@pytest.mark.parametrize("partition_by", [None, "block"])
def test_shape_matches_read_result(
    spark, store, monkeypatch, partition_by, max_footers
):
    monkeypatch.setattr(
        file_table, "MAX_FOOTERS_WITHOUT_JOB", max_footers, raising=False
    )
    table = store.table("odd crimes", partition_by)
    input_df = make_loaded_df(spark, EDGE_CASE_ROWS)
    assert table.shape() is None
    table.create(make_loaded_df(spark, []))
    assert table.shape() == (0, 17)

    table.append(input_df)
    table.append(input_df)
    with table.staged(input_df):
        assert table.shape() == (8, 17)

    # Simulate corruption by truncating the files in one folder.
    for file in Path(table.locations()[-1]).glob("*.parquet"):
        file.write_bytes(b"")
    assert table.shape() == Shape.of(table.read()) != (8, 17)


def test_csv_shape_counts_records(spark, tmp_path):
    export = CsvTable(spark, str(tmp_path))
    assert export.shape() is None
    export.overwrite(make_loaded_df(spark, EDGE_CASE_ROWS))
    assert export.shape() == (4, 17)
