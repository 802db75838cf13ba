"""Jobs that modify stored tables are idempotent and account for every input row."""

import pytest

from blotter.operators.cleaning import clean
from blotter.operators.validation import ValidationThresholds
from blotter.plans.changes.merge import (
    merge_incident_updates,
    merge_updates,
    create_incident_table,
)
from blotter.plans.changes.new_export import reload_years
from blotter.plans.deliveries.file_gate import stage_or_reject_files
from blotter.plans.deliveries.incremental import append_new_incidents
from blotter.plans.deliveries.intake import stage_or_quarantine
from blotter.plans.logs.audit_table import load_log_lines
from blotter.plans.quality.losses import clean_with_rejects
from blotter.schema import LOADED_COLUMNS, LOADED_SCHEMA
from blotter.session import create_small_df
from blotter.sinks.file_table import FileTable
from blotter.sources.dataset import read_incidents, read_loaded_columns, read_table
from blotter.sources.deliveries import parse_delivered_records
from tests.made_up import incident, make_loaded_df
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan


def test_merge_is_idempotent_after_partial_feed(spark, store, awkward_dir):
    updates = read_table(spark, awkward_dir, "incident_updates")
    table = create_incident_table(
        read_incidents(spark, awkward_dir), store.table("incidents")
    )
    for batch in (updates.where("withdrawn"), updates, updates):
        merge_updates(table, batch)
    assert_matches_sql(table.read(), merge_incident_updates, awkward_dir)
    table.compact()
    assert_matches_sql(table.read(), merge_incident_updates, awkward_dir)


def test_reload_years_is_idempotent(spark, store):
    def make_incidents_for_years(*years):
        return make_loaded_df(
            spark, [incident(n, incident_year=y) for n, y in enumerate(years)]
        )

    target = store.table("crimes", partition_by="incident_year")
    target.create(make_incidents_for_years(2019, 2020, 2020))
    first_report = [
        (2019, "kept", 1, 1, 0),
        (2020, "replaced", 2, 1, 0),
        (2021, "added", 0, 1, 0),
    ]
    rerun_report = [
        (2019, "kept", 1, 1, 0),
        (2020, "replaced", 1, 1, 0),
        (2021, "replaced", 1, 1, 0),
    ]
    assert_same_rows(
        reload_years(target, make_incidents_for_years(2020, 2021)).collect(),
        first_report,
    )
    assert_same_rows(
        reload_years(target, make_incidents_for_years(2020, 2021)).collect(),
        rerun_report,
    )


def make_arrests_for_years(spark, years):
    """Build a DataFrame with one arrest per given year, all with the same ID and a null block."""
    rows = [incident(1, incident_year=year, arrest=True, block=None) for year in years]
    return make_loaded_df(spark, rows)


def test_reload_report_reads_each_folder_once(spark, store, monkeypatch):
    target = store.table("crimes", partition_by="incident_year")
    target.create(make_arrests_for_years(spark, [2019, 2020]))
    original_read, folders_read = FileTable.read, []

    def spy_read(table, folders=None):
        folders_read.extend(table.locations(folders))
        return original_read(table, folders)

    monkeypatch.setattr(FileTable, "read", spy_read)
    plan = get_physical_plan(
        reload_years(target, make_arrests_for_years(spark, [2020, 2021]))
    )
    assert len(folders_read) == len(set(folders_read)) == 4
    assert plan.count("ReadSchema") == 2 and "Join" not in plan


@pytest.mark.parametrize(
    ("held", "new", "report"),
    [
        ([], [], []),
        ([2019, 2019], [], [(2019, "kept", 2, 2, 2)]),
        ([], [-1, 0, 0], [(-1, "added", 0, 1, 1), (0, "added", 0, 2, 2)]),
        (
            [None, 2019],
            [2019, 2019],
            [(None, "kept", 0, 1, 1), (2019, "replaced", 1, 2, 2)],
        ),
        (
            [None, 2019],
            [None, None],
            [(None, "added", 0, 2, 2), (2019, "kept", 1, 1, 1)],
        ),
    ],
)
def test_reload_handles_empty_input_duplicates_and_null_years(
    spark, store, held, new, report
):
    target = store.table("crimes", partition_by="incident_year")
    target.create(make_arrests_for_years(spark, held))
    assert_same_rows(
        reload_years(target, make_arrests_for_years(spark, new)).collect(), report
    )


def test_reload_does_not_create_missing_target(spark, store):
    target = store.table("crimes", partition_by="incident_year")
    with pytest.raises(FileNotFoundError):
        reload_years(target, make_arrests_for_years(spark, [2020]))
    assert not target.exists()


def test_delivered_incidents_are_appended_once(spark, store, awkward_dir):
    files = read_table(spark, awkward_dir, "delivery_files")
    target = store.table("crimes")
    target.create(create_small_df(spark, [], f"{LOADED_SCHEMA}, delivery_id bigint"))
    append_new_incidents(files, target)
    appended = target.read().collect()
    append_new_incidents(files, target)
    assert len(appended) == len({row.incident_id for row in appended}) > 0
    assert_same_rows(target.read().collect(), appended)


def test_every_delivered_record_is_staged_or_quarantined(spark, store, awkward_dir):
    files = read_table(spark, awkward_dir, "delivery_files")
    stage_or_quarantine(files, store.table("staging"), store.table("quarantine"))
    staged = store.table("staging").read()
    quarantined = store.table("quarantine").read()
    key_columns = ["delivery_id", "record_no"]
    input_keys = parse_delivered_records(files).select(key_columns).collect()
    assert_same_rows(
        staged.select(key_columns).union(quarantined.select(key_columns)).collect(),
        input_keys,
    )
    assert all(row.record for row in quarantined.collect())


def test_only_accepted_files_are_staged_and_rejected_files_are_preserved(
    spark, store, awkward_dir
):
    files = read_table(spark, awkward_dir, "delivery_files")
    staging = store.table("staging")
    rejected = store.table("rejected")
    verdicts = stage_or_reject_files(files, ValidationThresholds(), staging, rejected)

    accepted = verdicts.where("verdict = 'accepted'").drop("verdict")
    assert_same_rows(
        staging.read().groupBy("delivery_id").count().collect(), accepted.collect()
    )
    expected_rejected = files.join(accepted, "delivery_id", "left_anti")
    assert_same_rows(
        rejected.read().select(files.columns).collect(), expected_rejected.collect()
    )
    assert verdicts.select("verdict").distinct().count() == 9


def test_clean_and_rejected_rows_reconcile_with_input(spark, store, awkward_dir):
    incidents = read_loaded_columns(spark, awkward_dir)
    clean_with_rejects(incidents, store.table("clean"), store.table("rejects"))
    clean_rows, rejects = (
        store.table(name).read().collect() for name in ("clean", "rejects")
    )
    dropped_rows = [
        row[: len(LOADED_COLUMNS)] for row in rejects for _ in range(row.rows_dropped)
    ]
    assert_same_rows(clean_rows, clean(incidents).collect())
    assert_same_rows(clean_rows + dropped_rows, incidents.collect())


def test_every_log_line_is_loaded_or_quarantined(spark, store, awkward_dir):
    lines = read_table(spark, awkward_dir, "run_log")
    load_log_lines(lines, store.table("records"), store.table("quarantine"))
    unloaded_lines = lines.distinct().join(
        store.table("records").read(), "line_id", "left_anti"
    )
    assert_same_rows(
        store.table("quarantine").read().collect(), unloaded_lines.collect()
    )
