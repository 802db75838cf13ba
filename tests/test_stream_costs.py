"""A small micro-batch scans only a small fraction of a streaming job's stored data."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from blotter.operators.enrichment import with_target_fields
from blotter.operators.ranges import MAX_RANGES, compute_covering_ranges
from blotter.schema import LOADED_COLUMNS
from blotter.session import temporary_settings
from blotter.sinks.file_table import FileTable
from blotter.sources.dataset import stream_table
from blotter.streaming.arrest_changes import arrest_changes_job
from blotter.streaming.episodes import episodes_job
from blotter.streaming.export_files import export_load_job
from blotter.streaming.unfinished_stages import unfinished_stages_job
from tests.made_up import (
    make_csv_text,
    incident,
    make_incident_df,
    make_log_line,
    update,
    write_table,
)

STORED_ROW_COUNT = 4000
# Each small micro-batch touches one old and one recent range of the stored data.
UPDATED_IDS = (3, STORED_ROW_COUNT - 3)


def day(index):
    return datetime(2001, 1, 1) + timedelta(days=2 * index)


def make_dated_incidents(incident_ids):
    return [incident(n, occurred_at=day(n)) for n in incident_ids]


@pytest.fixture(autouse=True)
def small_pages(spark):
    with temporary_settings(spark, {"parquet.page.row.count.limit": "20"}):
        yield


@pytest.fixture
def rows_read_by(monkeypatch):
    """Provide a function that drains a job and counts rows scanned after Parquet data skipping."""

    def count_scanned_rows(job):
        original_read, dfs = FileTable.read, []

        def spy_read(*args, **kwargs):
            dfs.append(original_read(*args, **kwargs))
            return dfs[-1]

        monkeypatch.setattr(FileTable, "read", spy_read)
        job.drain()
        total = 0
        for df in dfs:
            df.collect()
            scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
            total += scan.metrics().apply("numOutputRows").value()
        return total

    return count_scanned_rows


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that appends rows to a landing table and returns its stream."""

    def append_rows(name, rows):
        (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
        write_table(tmp_path / f"{name}.parquet/{len(rows)}.parquet", name, rows)
        return stream_table(spark, str(tmp_path), name)

    return append_rows


def test_ranges_cover_all_values_and_exclude_widest_gaps(spark):
    values = (
        spark.range(50_000).select(F.col("id") + F.col("id") % 40 * 10**9).toDF("value")
    )
    ranges = compute_covering_ranges(values, "value")
    assert (
        len(ranges) == MAX_RANGES
        and sum(high - low for low, high in ranges) < 9 * 10**9
    )
    assert all(
        any(low <= n <= high for low, high in ranges) for (n,) in values.collect()
    )
    assert compute_covering_ranges(values.limit(0), "value") == []


def test_arrest_changes(spark, store, land, rows_read_by):
    existing_df = make_incident_df(spark, make_dated_incidents(range(STORED_ROW_COUNT)))
    updates = land("incident_updates", [update(n, n, arrest=True) for n in UPDATED_IDS])
    job = arrest_changes_job(
        existing_df, updates, store.table("states"), store.table("events")
    )
    assert 0 < rows_read_by(job) < STORED_ROW_COUNT / 10
    assert store.table("events").shape().rows == len(UPDATED_IDS)


def test_episodes(store, land, rows_read_by):
    episodes_job(
        land("incidents", make_dated_incidents(range(STORED_ROW_COUNT))),
        store.table("episodes"),
    ).drain()
    late_stream = land(
        "incidents", [incident(-n, occurred_at=day(n)) for n in UPDATED_IDS]
    )
    assert (
        0
        < rows_read_by(episodes_job(late_stream, store.table("episodes")))
        < STORED_ROW_COUNT / 10
    )


def test_unfinished_stages(store, land, rows_read_by):
    def make_job(messages, day_indices):
        log_lines = [
            make_log_line(day(n), message) for n in day_indices for message in messages
        ]
        rows = [
            {"line_id": n, "log_id": 1, "line_text": text}
            for n, text in enumerate(log_lines)
        ]
        return unfinished_stages_job(
            land("run_log", rows), store.table("a"), store.table("b")
        )

    make_job(["Export started", "Validation complete"], range(STORED_ROW_COUNT)).drain()
    assert (
        0
        < rows_read_by(make_job(["Export complete"], UPDATED_IDS))
        < 2 * STORED_ROW_COUNT / 10
    )


def test_export_files(spark, store, tmp_path, rows_read_by):
    existing_df = with_target_fields(
        make_incident_df(spark, make_dated_incidents(range(STORED_ROW_COUNT))).select(
            *LOADED_COLUMNS
        )
    )
    store.table("crimes", "incident_year", "incident_id").create(existing_df)
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/more.csv").write_text(
        make_csv_text(make_dated_incidents([*UPDATED_IDS, STORED_ROW_COUNT]))
    )
    assert (
        0
        < rows_read_by(export_load_job(str(tmp_path / "landing"), store))
        < STORED_ROW_COUNT / 10
    )
    assert store.table("crimes").shape().rows == STORED_ROW_COUNT + 1
