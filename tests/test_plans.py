"""Check physical plans for the optimizations the jobs need to scale."""

import re

import pytest

from blotter.operators import joins, spreading
from blotter.operators.cleaning import clean
from blotter.plans.estimates.samples import review_sample
from blotter.plans.etl.transform import dedup_by_case_number, time_features
from blotter.plans.reports.blocks import top_blocks_per_district
from blotter.sinks.keyed_table import KeyedTable
from blotter.sources.csv_records import filter_well_formed
from blotter.sources.dataset import read_table
from blotter.sources.deliveries import parse_delivered_records
from blotter.sources.run_log import log_records
from tests.support import get_physical_plan


def test_scan_prunes_unused_columns(spark, sample_dir):
    read_schema = "ReadSchema: struct<incident_id:bigint,occurred_at:timestamp_ntz,incident_year:int>"
    assert read_schema in get_physical_plan(time_features(spark, sample_dir))


def test_case_deduplication_uses_partial_aggregation(spark, sample_dir):
    plan = get_physical_plan(dedup_by_case_number(spark, sample_dir))
    assert "partial_min" in plan and "Window" not in plan


@pytest.mark.parametrize("query", [review_sample, top_blocks_per_district])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, sample_dir))
    )


def test_filters_do_not_duplicate_csv_parsing(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(spreading, "SMALL_BYTES_PER_CORE", 1)
    records = parse_delivered_records(read_table(spark, sample_dir, "delivery_files"))
    plan = get_physical_plan(records)
    assert "Exchange" not in plan and "Python" not in plan
    assert (
        get_physical_plan(clean(filter_well_formed(records))).count("concat(,, record")
        == 1
    )


def test_filters_do_not_duplicate_log_parsing(spark, sample_dir):
    records = log_records(read_table(spark, sample_dir, "run_log"), "stage", "result")
    assert get_physical_plan(records.where("stage = 'Export'")).count("from_json") == 1


def test_stored_lookup_table_size_is_checked_without_copying(
    spark, sample_dir, monkeypatch
):
    codes = read_table(spark, sample_dir, "offense_codes")
    lookup = joins.LookupTable(codes, stored=True)
    assert lookup.is_small and lookup.table.inputFiles() == codes.inputFiles()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert not joins.LookupTable(codes, stored=True).is_small


def test_keyed_table_scans_base_values_once(spark, store):
    table = KeyedTable(store.table("keyed"), ["id"], ["version"])
    table.upsert(spark.range(1000).selectExpr("id", "1 AS version", "'old' AS value"))
    table.upsert(spark.range(3).selectExpr("id", "2 AS version", "'new' AS value"))
    # One scan of the base data and one of the changes. Other scans read only keys and versions.
    assert len(re.findall(r"ReadSchema: .*value", get_physical_plan(table.read()))) == 2


def test_keyed_table_read_avoids_shuffle_after_small_upsert(spark, store):
    table = KeyedTable(store.table("keyed"), ["id"], ["version"])
    table.upsert(spark.range(1000).selectExpr("id", "1 AS version"))
    table.upsert(spark.range(3).selectExpr("id", "2 AS version"))
    assert "hashpartitioning" not in get_physical_plan(table.read())
