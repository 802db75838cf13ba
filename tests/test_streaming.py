"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from blotter.operators.validation import ValidationThresholds
from blotter.plans.changes.merge import incident_table, create_incident_table
from blotter.sinks.file_table import FileTable
from blotter.sources.dataset import read_incidents, stream_table
from blotter.streaming import (
    arrest_changes,
    episodes,
    export_files,
    merge,
    quality,
    sliding_counts,
    summary,
    unfinished_stages,
)
from tests.made_up import HEADERS, make_csv_text, incident, write_table
from tests.support import assert_matches_sql, assert_same_rows, fetch_sql_rows

NUM_BATCHES = 4


@pytest.fixture
def drain_with_stop(monkeypatch):
    """Provide a function that crashes a job between a commit and its checkpoint, then reruns it."""
    original_publish = FileTable._publish

    def crash_and_restart(make_job, commits_before_crash):
        job, commits = make_job(), []

        def publish_then_crash(*args):
            commits.append(original_publish(*args))
            if len(commits) == commits_before_crash:
                raise RuntimeError("planned stop")

        with monkeypatch.context() as patch:
            patch.setattr(FileTable, "_publish", publish_then_crash)
            with pytest.raises(StreamingQueryException, match="planned stop"):
                job.drain()
        make_job().drain()

    return crash_and_restart


@pytest.fixture
def feed(spark, tmp_path, awkward_dir, drain_with_stop):
    """Provide a function that replays a table in batches, crashing and restarting a job in each."""

    def replay_table(name, make_job, order_by=None, commits_per_batch=1):
        rows = pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        if order_by:
            rows.sort(key=lambda row: row[order_by])
        landing = tmp_path / f"{name}.parquet"
        landing.mkdir()
        rng = random.Random(5)
        batch_size = len(rows) // NUM_BATCHES + 1
        for batch_index in range(NUM_BATCHES):
            seen = rows[: batch_index * batch_size]
            batch = rows[batch_index * batch_size :][:batch_size] + rng.sample(
                seen, len(seen) // 5
            )
            write_table(
                landing / f"{batch_index}.parquet", name, rng.sample(batch, len(batch))
            )
            drain_with_stop(
                lambda: make_job(stream_table(spark, str(tmp_path), name)),
                commits_before_crash=batch_index % commits_per_batch + 1,
            )

    return replay_table


def test_merge(spark, feed, store, awkward_dir):
    file_table = store.table("incidents")
    create_incident_table(
        read_incidents(spark, awkward_dir), file_table, merge.LIVE_COLUMNS
    )
    feed(
        "incident_updates",
        lambda stream: merge.merge_job(stream, incident_table(file_table)),
    )
    assert_matches_sql(
        incident_table(file_table).read(), merge.stream_merge_updates, awkward_dir
    )


def test_quality_monitor(feed, store, awkward_dir):
    table = store.table("quality")
    feed(
        "incident_updates",
        lambda stream: quality.quality_monitor_job(
            stream, table, ValidationThresholds()
        ),
    )
    result = table.read().drop(*quality.NULL_COUNTERS)
    assert_matches_sql(result, quality.stream_quality_monitor, awkward_dir)


def test_sliding_counts_and_late_reports(feed, store, awkward_dir):
    counts = store.table("counts")
    late_reports = store.table("late")
    feed(
        "incident_updates",
        lambda stream: sliding_counts.sliding_counts_job(stream, counts, late_reports),
        order_by="update_id",
        commits_per_batch=2,
    )
    assert_matches_sql(
        counts.read(), sliding_counts.stream_district_sliding_counts, awkward_dir
    )
    late_reports_sql = """SELECT min(update_id) FROM incident_updates GROUP BY incident_id
        HAVING first(received_at > occurred_at + INTERVAL 30 DAYS ORDER BY update_id)"""
    assert_same_rows(
        late_reports.read().select("update_id").collect(),
        fetch_sql_rows(awkward_dir, late_reports_sql),
    )


def test_episodes(feed, store, awkward_dir):
    file_table = store.table("episodes")
    feed("incidents", lambda stream: episodes.episodes_job(stream, file_table))
    result = (
        episodes.episode_table(file_table)
        .read()
        .where("incidents >= 2")
        .drop("batch_id")
    )
    assert_matches_sql(result, episodes.stream_block_episodes, awkward_dir)


def test_arrest_changes(spark, feed, store, awkward_dir):
    existing_df = read_incidents(spark, awkward_dir)
    states = store.table("a")
    events = store.table("b")
    feed(
        "incident_updates",
        lambda stream: arrest_changes.arrest_changes_job(
            existing_df, stream, states, events
        ),
        order_by="update_id",
        commits_per_batch=2,
    )
    assert_matches_sql(events.read(), arrest_changes.stream_arrest_changes, awkward_dir)


def test_unfinished_stages(feed, store, awkward_dir):
    alerts = store.table("alerts")
    end_events = store.table("endings")
    feed(
        "run_log",
        lambda stream: unfinished_stages.unfinished_stages_job(
            stream, alerts, end_events
        ),
        commits_per_batch=2,
    )
    open_alerts = unfinished_stages.alert_table(alerts).read()
    result = open_alerts.withColumnRenamed("logged_at", "started_at")
    assert_matches_sql(result, unfinished_stages.stream_unfinished_stages, awkward_dir)


def test_export_files(tmp_path, store, drain_with_stop):
    landing = tmp_path / "landing"
    landing.mkdir()
    # The malformed record is synthetic.
    input_files = {
        "first.csv": make_csv_text(
            [incident(1), incident(2), incident(3, arrest="maybe")]
        ),
        "2nd [copy] 5%.csv": make_csv_text(
            [incident(2, district="001"), incident(4)], HEADERS[::-1]
        ),
        "empty.csv": make_csv_text([]),
        "third.csv": make_csv_text(
            [incident(1, block="MOVED ST"), incident(5, latitude=0.0)]
        ),
    }
    for name, text in input_files.items():
        (landing / name).write_text(text)
        drain_with_stop(lambda: export_files.export_load_job(str(landing), store), 1)

    assert sorted(
        row.incident_id for row in store.table("crimes").read().collect()
    ) == [1, 1, 2, 4]
    (quarantined,) = store.table("quarantine").read().collect()
    assert (Path(quarantined.file).name, quarantined.column_name) == (
        "first.csv",
        "Arrest",
    )


def test_running_job_ingests_new_files(spark, store, tmp_path):
    landing = tmp_path / "incidents.parquet"
    table = store.table("summary")
    landing.mkdir()
    job = summary.yearly_summary_job(
        stream_table(spark, str(tmp_path), "incidents"), table
    )
    query = job.start(processingTime="100 milliseconds")
    try:
        for batch_index in (1, 2):
            write_table(
                tmp_path / "upload", "incidents", [incident(0), incident(batch_index)]
            )
            (tmp_path / "upload").rename(landing / f"{batch_index}.parquet")
            query.processAllAvailable()
            assert table.read().first().incidents == batch_index + 1
    finally:
        query.stop()


def test_stream_restores_session_config_and_leaves_no_active_queries(
    spark, awkward_dir
):
    original_conf = spark.conf.getAll
    summary.stream_summary_by_year_type(spark, awkward_dir)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
