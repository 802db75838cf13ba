"""The reporting mart load and the repaired-incident load are incremental and idempotent."""

import logging

import pytest

from blotter.operators.cleaning import clean
from blotter.plans.etl.recovery import SimulatedCrash, CrashingStore
from blotter.plans.etl.transform import clean_incidents
from blotter.plans.models.missing_place import fill_missing_place
from blotter.plans.repair.rescue import (
    load_repaired_incidents,
    repair_rejected_incidents,
)
from blotter.plans.reports.star_schema import FACT_TABLE, load_mart, read_mart
from blotter.sources.dataset import read_table
from tests.made_up import NAN, incident, make_loaded_df, write_dataset
from tests.support import assert_same_rows


def test_interrupted_mart_load_can_be_retried_without_data_loss(spark, store):
    rows = [incident(1), incident(2, block="NEW ST"), incident(3, description="simple")]
    assert load_mart(make_loaded_df(spark, rows[:1]), store) == 1
    initial_fact_locations = store.table(FACT_TABLE).locations()
    with pytest.raises(SimulatedCrash):
        load_mart(
            make_loaded_df(spark, rows),
            CrashingStore(spark, store.root, stop_at="place"),
        )
    assert read_mart(store).collect() == make_loaded_df(spark, rows[:1]).collect()

    assert [load_mart(make_loaded_df(spark, rows), store) for _ in range(2)] == [2, 0]
    assert_same_rows(read_mart(store).collect(), make_loaded_df(spark, rows).collect())
    assert store.table(FACT_TABLE).locations()[:1] == initial_fact_locations


def test_repaired_incident_load_reports_counts_and_is_idempotent(
    spark, store, awkward_dir
):
    rows = [
        incident(1),
        incident(2, latitude=NAN, fbi_code=None),
        incident(3, latitude=0.0),
    ]
    incidents = make_loaded_df(spark, rows * 2)
    target = store.table("crimes")
    target.create(clean(incidents).selectExpr("*", "string(NULL) AS repaired_columns"))
    lookups = (
        read_table(spark, awkward_dir, name) for name in ("beat_areas", "offense_codes")
    )
    repaired = repair_rejected_incidents(incidents, *lookups)
    assert [load_repaired_incidents(repaired, target) for _ in range(2)] == [
        (1, 1),
        (0, 1),
    ]
    stored = target.read().select("incident_id", "repaired_columns").collect()
    assert_same_rows(stored, [(1, None), (2, "fbi_code,latitude")])


def test_cleaning_and_place_imputation_log_metrics(spark, tmp_path, caplog):
    rows = [
        incident(1),
        incident(1),
        incident(2, block=None),
        incident(3, latitude=0.0),
    ]
    rows += [incident(4, incident_year=2024), incident(5, incident_year=2024)]
    rows[-1]["location_description"] = "PARK"
    data_dir = write_dataset(tmp_path, incidents=rows)
    with caplog.at_level(logging.INFO, "blotter"):
        clean_incidents(spark, data_dir)
        fill_missing_place(spark, data_dir)
    assert "1 null cells, 1 duplicates and 1 rows outside the box" in caplog.text
    assert "on the later years: 0.5" in caplog.text
