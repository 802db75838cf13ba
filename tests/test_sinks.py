"""Test table sinks and the load protocol on the file system, catalog and an embedded database."""

import csv
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from blotter.session import create_small_df
from blotter.sinks.catalog_table import CatalogStore
from blotter.sinks.csv_table import CsvTable
from blotter.sinks.keyed_table import KeyedTable
from blotter.workspace import new_folder_path
from tests.made_up import DST_GAP_TIMESTAMP
from tests.support import assert_same_rows


@pytest.fixture
def catalog(spark):
    database = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    return CatalogStore(spark, database)


def make_batch(spark, *ids):
    return create_small_df(
        spark, [(n, f"C{n}") for n in ids], "Id bigint, `Case Number` string"
    )


def read_stored_ids(table):
    return sorted(row.Id for row in table.read().collect())


def test_reader_keeps_snapshot_after_overwrite(spark, store):
    table = store.table("crimes")
    table.create(make_batch(spark, 1))
    snapshot_df = table.read()
    snapshot_locations = table.locations()
    table.overwrite(make_batch(spark, 2, 3))
    assert (snapshot_df.count(), table.read().count()) == (1, 2)
    assert table.unused_locations() == snapshot_locations


@pytest.mark.parametrize("partition_by", [None, "Id"])
def test_micro_batches_are_appended_once_and_compacted(
    spark, store, monkeypatch, partition_by
):
    monkeypatch.setattr("blotter.sinks.file_table.GATHER_EVERY_BATCHES", 3)
    table = store.table("events", partition_by)
    reader = store.table("events")
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.append_batch(make_batch(spark, 7), batch_id)
        assert read_stored_ids(reader) == [7] * (batch_id + 1)
    assert len(table.locations()) == 2


def test_append_rejects_mismatched_column_types(spark, store):
    table = store.table("crimes")
    table.create(make_batch(spark, 1))
    with pytest.raises(ValueError, match="bigint"):
        table.append(make_batch(spark, 2).withColumn("Id", F.col("Id").cast("string")))


def test_replace_partitions_preserves_other_partition_files(spark, store):
    table = store.table("crimes", partition_by="Id")
    table.create(make_batch(spark, 1, 2, 2))
    first_partition = table.locations()[0]
    table.replace_partitions(make_batch(spark, 2, 3))
    assert read_stored_ids(table) == read_stored_ids(store.table("crimes")) == [1, 2, 3]
    assert first_partition in table.locations()


@pytest.mark.parametrize("bulk_rows", [3, 50_000])
def test_keyed_table_keeps_latest_versions_across_compactions(spark, store, bulk_rows):
    file_table = store.table("keyed")
    file_table.create(
        spark.range(bulk_rows).selectExpr("id", "5 AS version", "false AS gone")
    )
    table = KeyedTable(
        file_table, ["id"], ["version"], deleted="gone", max_change_folders=2
    )
    changes = [(0, 7, True), (1, 4, True), (0, 6, False), (-1, 1, False), (2, 9, False)]
    for change in changes + changes[:1]:
        table.upsert(
            create_small_df(spark, [change], "id bigint, version int, gone boolean")
        )
    assert_same_rows(table.read().where("id < 3").collect(), [(-1, 1), (1, 5), (2, 9)])
    assert table.read().count() == bulk_rows
    assert len(file_table.locations()) <= 2


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text('a "\\,\r\n\t#é\0\N{ZERO WIDTH NO-BREAK SPACE}'),
        min_size=40,
        max_size=40,
    )
)
def test_csv_export_round_trips_arbitrary_text(spark, texts):
    rows = [
        (text, DST_GAP_TIMESTAMP.replace(microsecond=7), text)
        for text in [*texts, "", "NA", "\\N"]
    ]
    export = CsvTable(spark, new_folder_path(spark, "csv"))
    export.overwrite(
        create_small_df(spark, rows, "first string, time timestamp_ntz, last string")
    )
    assert_same_rows(export.read().collect(), rows)


@pytest.mark.parametrize("same_run", [True, False])
def test_csv_export_overwrites_previous_export(spark, tmp_path, monkeypatch, same_run):
    CsvTable(spark, str(tmp_path)).overwrite(make_batch(spark, 1, 2))
    if not same_run:
        monkeypatch.setattr("blotter.sinks.csv_table._own_folders", {})
    export = CsvTable(spark, str(tmp_path))
    export.overwrite(make_batch(spark, 3))
    (file,) = tmp_path.rglob("*.csv")
    assert list(csv.reader(file.read_text().splitlines())) == [
        ["Id", "Case Number"],
        ["3", "C3"],
    ]
    assert len(export.unused_locations()) == (0 if same_run else 1)


@pytest.mark.parametrize(
    ("write", "after"), [("append", [1, 2, 3]), ("overwrite", [3])]
)
def test_catalog_table_writes_are_atomic(spark, catalog, monkeypatch, write, after):
    table = catalog.table("crimes")
    original_sql = spark.sql
    snapshots = []
    monkeypatch.setattr("blotter.sinks.catalog_table.MAX_PARTS", 2)
    table.create(make_batch(spark, 1))
    table.append(make_batch(spark, 2))

    def spy_sql(statement):
        if not statement.startswith("DESCRIBE"):
            snapshots.append(read_stored_ids(table))
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", spy_sql)
    getattr(table, write)(make_batch(spark, 3))
    assert table.unused_parts() == []
    assert snapshots == [[1, 2]] + [after] * (len(snapshots) - 1)
