"""Tests that episodes merge in a single pass and that the task count scales with the row count."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from blotter.sinks.keyed_table import KeyedTable
from blotter.sources.dataset import stream_table
from blotter.streaming import episodes
from tests.made_up import incident, write_table
from tests.support import assert_same_rows

SPANS_PER_TASK = 100
BLOCKS = [f"{number:03d}XX MADE UP ST" for number in range(40)]
STORED_DAYS = range(0, 20, 2)


def day(offset):
    return datetime(2020, 1, 1) + timedelta(days=offset)


@pytest.fixture
def files(store):
    return store.table("episodes")


@pytest.fixture
def merge(spark, files, tmp_path, monkeypatch):
    """Provide a function that streams one arrest per (block, day) pair.

    The function returns the number of rows written by each task.
    """
    monkeypatch.setattr(episodes, "SPANS_PER_TASK", SPANS_PER_TASK, raising=False)
    landing_dir = tmp_path / "incidents.parquet"
    landing_dir.mkdir()

    def run_batch(block_days):
        batch_index = len(list(landing_dir.iterdir()))
        rows = [
            incident(
                batch_index * 1000 + n,
                block=block,
                occurred_at=day(offset),
                arrest=True,
            )
            for n, (block, offset) in enumerate(block_days)
        ]
        write_table(landing_dir / f"{batch_index}.parquet", "incidents", rows)
        episodes.episodes_job(
            stream_table(spark, str(tmp_path), "incidents"), files
        ).drain()
        output_files = Path(files.locations()[-1]).glob("*.parquet")
        return [pq.read_metadata(file).num_rows for file in output_files]

    return run_batch


def test_large_batch_is_merged_by_multiple_tasks(merge):
    rows_per_task = merge((block, offset) for block in BLOCKS for offset in STORED_DAYS)
    assert sum(rows_per_task) == len(BLOCKS) * len(STORED_DAYS)
    assert max(rows_per_task) < 2 * SPANS_PER_TASK


def test_small_batch_affecting_many_episodes_is_merged_by_multiple_tasks(merge, files):
    merge((block, offset) for block in BLOCKS for offset in STORED_DAYS)
    hot_block, *other_blocks = BLOCKS
    late_events = [(hot_block, offset) for offset in range(1, 18, 2)]
    late_events += [(block, offset) for block in other_blocks for offset in (-1, 17)]
    assert len(late_events) < SPANS_PER_TASK
    assert len(merge(late_events)) >= len(BLOCKS) * len(STORED_DAYS) / SPANS_PER_TASK

    spans = [(-1, 0), *((offset, offset) for offset in range(2, 16, 2)), (16, 18)]
    expected = [
        (hot_block, 0, 18),
        *((block, *span) for block in other_blocks for span in spans),
    ]
    assert_same_rows(
        episodes.episode_table(files).read().drop("batch_id").collect(),
        [
            (block, day(start), day(end), end - start + 1, end - start + 1)
            for block, start, end in expected
        ],
    )


def test_updated_and_deleted_episodes_are_computed_in_one_pass(merge, monkeypatch):
    original_upsert, plans = KeyedTable.upsert, []

    def capture_plan_and_upsert(table, changes, batch_id):
        plans.append(changes._jdf.queryExecution().optimizedPlan().toString())
        original_upsert(table, changes, batch_id)

    monkeypatch.setattr(KeyedTable, "upsert", capture_plan_and_upsert)
    merge([(BLOCKS[0], 0)])
    assert [plan.count("Window [max(own_start") for plan in plans] == [1]
