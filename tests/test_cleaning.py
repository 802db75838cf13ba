"""Tests for cleaning, enrichment and summaries, using hand-written rows."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blotter.operators import summaries
from blotter.operators.cleaning import (
    ObservedCleaning,
    clean,
    keep_first,
    keep_inside,
    standardize_names,
    triage,
)
from blotter.operators.enrichment import severity, with_time_features
from blotter.session import create_small_df
from blotter.sources.dataset import read_loaded_columns
from tests.made_up import NAN, incident, make_loaded_df
from tests.support import assert_same_rows


def test_drop_counts_exclude_rows_rejected_by_earlier_steps(spark):
    incomplete_row = incident(1, block=None, district=None, latitude=NAN, longitude=0.0)
    rows = [incomplete_row] * 2 + [incident(2, latitude=0.0)] * 3 + [incident(3)] * 2
    valid_df, rejected_df, counts = triage(make_loaded_df(spark, rows))

    assert counts == (6, 3, 1)
    assert [row.incident_id for row in valid_df.collect()] == [3]
    assert_same_rows(
        rejected_df.select(
            "incident_id", "reason", "rows_dropped", "missing_columns"
        ).collect(),
        [
            (1, "missing_value", 2, "block,district,latitude"),
            (2, "duplicate", 2, None),
            (2, "out_of_bounds", 1, None),
            (3, "duplicate", 1, None),
        ],
    )


@pytest.mark.parametrize(
    ("min_rows", "broadcast_bytes"), [(10**6, 2**20), (0, 2**20), (0, 0)]
)
def test_observed_cleaning_matches_triage_rows_and_counts(
    spark, awkward_dir, monkeypatch, min_rows, broadcast_bytes
):
    monkeypatch.setattr("blotter.operators.cleaning.MIN_ROWS_TO_PRESELECT", min_rows)
    monkeypatch.setattr("blotter.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes)
    df = read_loaded_columns(spark, awkward_dir)
    df = df.union(df.where("arrest").withColumn("block", F.lit("SAME ID, OTHER ROW")))
    observed = ObservedCleaning(df)
    triaged = triage(df)
    assert_same_rows(observed.kept.collect(), triaged.kept.collect())
    assert observed.counts() == triaged.counts


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, awkward_dir):
    df = read_loaded_columns(spark, awkward_dir)
    expected = clean(df).collect()
    assert_same_rows(clean(clean(df.repartition(7))).collect(), expected)
    assert_same_rows(triage(df).kept.collect(), expected)


def test_bounding_box_is_inclusive_at_float_precision(spark):
    inside = [(41.6, -87.9), (42.1, -87.5), (41.8, 87.7)]
    outside = [(41.5999, -87.7), (41.8, -87.9001), (NAN, -87.7), (41.8, None)]
    points = [(number, *point) for number, point in enumerate(inside + outside)]
    df = create_small_df(spark, points, "number int, latitude float, longitude float")
    assert [row.number for row in keep_inside(df).collect()] == [0, 1, 2]


def test_keep_first_handles_null_keys_and_special_characters_in_column_names(spark):
    rows = [("A", 7), ("A", 3), ("a", 9), (None, 5), (None, 4)]
    df = create_small_df(spark, rows, "`Case No.` string, `Record Id` int")
    deduplicated_df = keep_first(
        df, ["Case No."], ["Record Id"], count_dropped_as="dropped"
    )
    assert_same_rows(
        deduplicated_df.collect(), [("A", 3, 1), ("a", 9, 0), (None, 4, 1)]
    )


def test_standardizes_column_names_and_raises_on_collision(spark):
    df = create_small_df(spark, [], "ID int, ` FBI Code` int, IUCR int")
    assert standardize_names(df).columns == ["Id", "Fbi Code", "Iucr"]
    with pytest.raises(ValueError, match="Id"):
        standardize_names(df.toDF("ID", "id ", "other"))


def test_severity_matches_types_exactly(spark):
    types = [("ARSON",), ("THEFT",), ("CRIM SEXUAL ASSAULT",), ("Theft",), (None,)]
    labels = (
        create_small_df(spark, types, "primary_type string")
        .select(severity())
        .collect()
    )
    assert [row.severity for row in labels] == [
        "violent",
        "property",
        "other",
        "other",
        "other",
    ]


def test_time_features_never_overwrite_a_column(spark):
    days = [(datetime(2020, 3, day), 1999) for day in (6, 7, 8, 9)]
    df = create_small_df(spark, days, "occurred_at timestamp_ntz, Year int")
    weekend_flags = [row.event_is_weekend for row in with_time_features(df).collect()]
    assert weekend_flags == [False, True, True, False]
    with pytest.raises(ValueError, match="year"):
        with_time_features(df, prefix="")


def test_arrest_rates_are_sorted_by_the_unrounded_rate(spark):
    counts = [("A", 10_000, 3333), ("B", 3, 1), ("C", 160, 23), ("D", 6, 2)]
    df = create_small_df(
        spark, counts, "primary_type string, incidents bigint, arrests bigint"
    )
    one_third_pct = Decimal("33.33")
    expected = [
        ("B", one_third_pct),
        ("D", one_third_pct),
        ("A", one_third_pct),
        ("C", Decimal("14.38")),
    ]
    assert summaries.arrest_rates(df).collect() == expected
