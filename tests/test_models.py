"""Test models against simple baselines on held-out data and against injected patterns."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from blotter.plans.models.arrest_likelihood import arrest_likelihood_model
from blotter.plans.models.beat_segments import beat_profile_segments, segment_beats
from blotter.plans.models.forecast import district_month_forecast, forecast_year
from blotter.plans.models.missing_place import fill_missing_place
from blotter.plans.models.oddness import (
    get_context_value_pairs,
    score_anomalies,
    unusual_incident_scores,
)
from blotter.plans.models.risk_map import forecast_weekly_risk, self_exciting_risk_map
from blotter.session import create_small_df
from blotter.sources.dataset import read_incidents
from tests.made_up import incident, make_incident_df, write_dataset
from tests.support import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


@pytest.mark.parametrize("past_rows", [0, 30])
def test_arrest_model_handles_no_positive_training_labels(spark, tmp_path, past_rows):
    holdout = [
        incident(-n, incident_year=2021, primary_type="NEW", arrest=n == 1)
        for n in (1, 2)
    ]
    data_dir = write_dataset(
        tmp_path, incidents=[*map(incident, range(past_rows)), *holdout]
    )
    (probability,) = {
        row.probability for row in arrest_likelihood_model(spark, data_dir).collect()
    }
    assert 0 < probability < 0.51


def test_place_imputation_accuracy_meets_mode_per_type_baseline(spark, realistic_dir):
    ((baseline,),) = fetch_sql_rows(
        realistic_dir,
        """WITH held AS (SELECT DISTINCT * FROM incidents WHERE location_description IS NOT NULL)
        SELECT avg((location_description = usual)::INT) FROM held JOIN (
            SELECT primary_type, mode(location_description) AS usual FROM held
            WHERE incident_year <= 2020 GROUP BY 1
        ) USING (primary_type) WHERE incident_year > 2020""",
    )
    rows = fill_missing_place(spark, realistic_dir).collect()
    is_correct = [
        place == suggested for _, place, suggested in rows if place is not None
    ]
    assert np.mean(is_correct) >= baseline - 0.01


def test_every_non_training_incident_gets_a_place_seen_in_training(spark, data_dir):
    incidents = fetch_sql_rows(
        data_dir,
        "SELECT DISTINCT incident_id, location_description, incident_year FROM incidents",
    )
    training = {row for row in incidents if row[1] is not None and row[2] <= 2020}
    rows = fill_missing_place(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [row[:2] for row in set(incidents) - training]
    )
    assert {row.suggested_place for row in rows} <= {row[1] for row in training}


def test_forecast_ignores_outlier_month_and_target_year(spark):
    steady = [
        (1, datetime(y, m, 5)) for y in range(2018, 2025) for m in range(1, 13)
    ] * 10
    outliers = [(1, datetime(2023, 6, 5)), (1, datetime(2025, 2, 5))] * 2000
    incidents = create_small_df(
        spark, steady + outliers, "district smallint, occurred_at timestamp_ntz"
    )
    forecasts = [row.forecast for row in forecast_year(incidents, 2025).collect()]
    assert forecasts == pytest.approx([10] * 12, rel=0.1)


def test_forecast_training_includes_earliest_years(spark):
    rows = [(1, datetime(y, m, 5)) for y in range(2001, 2025) for m in range(1, 13)]
    rows += [(2, datetime(2010, m, 5)) for m in range(1, 13)] + [
        (1, datetime(202, 1, 5))
    ]
    incidents = create_small_df(
        spark, rows * 10, "district smallint, occurred_at timestamp_ntz"
    )
    yearly = dict(
        forecast_year(incidents, 2025).groupBy("district").sum("forecast").collect()
    )
    assert 0 < yearly[2] < 10 and yearly[1] == pytest.approx(120, rel=0.1)


def test_forecast_from_sparse_history_is_finite(spark, awkward_dir):
    rows = district_month_forecast(spark, awkward_dir).collect()
    assert rows and all(0 <= row.forecast < 10_000 for row in rows)


def test_every_beat_is_assigned_to_nearest_centroid(spark, data_dir):
    query = """SELECT DISTINCT incident_id, beat, primary_type
        FROM incidents JOIN known_types USING (primary_type) WHERE beat IS NOT NULL"""
    _, beats, types = zip(*fetch_sql_rows(data_dir, query))
    profiles = pd.crosstab(pd.Series(beats), pd.Series(types), normalize="index")
    result = beat_profile_segments(spark, data_dir).toPandas().set_index("beat")
    centroids = profiles.groupby(result.segment).mean()

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert result.incidents.to_dict() == Counter(beats)
    for beat, profile in profiles.iterrows():
        distances = np.sqrt(((centroids - profile) ** 2).sum(axis=1))
        assert result.distance[beat] == pytest.approx(
            distances[result.segment[beat]], abs=1e-6
        )
        assert result.distance[beat] == pytest.approx(distances.min(), abs=1e-6)


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_segment_count_does_not_exceed_distinct_profiles(spark, kinds):
    shares = [0.0] * 40 + [i / 1000 for i in range(kinds)]
    rows = [(beat, 1000, [share, 1 - share]) for beat, share in enumerate(shares)]
    profiles = create_small_df(
        spark, rows, "beat bigint, incidents bigint, profile array<double>"
    )
    assert {row.segment for row in segment_beats(profiles).collect()} == set(
        range(1, kinds + 1)
    )


def test_injected_entry_errors_rank_among_top_anomalies(spark, sample_dir):
    df = read_incidents(spark, sample_dir)
    top_pair = (
        df.dropna().groupBy("block", "iucr").count().orderBy("count", "iucr").tail(1)[0]
    )
    original = (
        df.where((df.block == top_pair.block) & (df.iucr == top_pair.iucr))
        .first()
        .asDict()
    )
    # The errors are synthetic. Each value is plausible in isolation.
    errors = {
        "type_for_code": {"primary_type": "NARCOTICS", "location_description": None},
        "district_for_area": {"district": original["district"] - 10},
        "degrees_for_area": {"latitude": original["latitude"] - 0.25},
    }
    injected = [
        original | error | {"incident_id": -n}
        for n, error in enumerate(errors.values())
    ]
    scores = score_anomalies(
        df.union(make_incident_df(spark, injected)), get_context_value_pairs()
    )

    anomalies = (
        scores.where("incident_id <= 0")
        .orderBy("incident_id", ascending=False)
        .collect()
    )
    assert [row.main_reason for row in anomalies] == list(errors)
    assert all(row.rank <= 0.1 * scores.count() for row in anomalies)


def test_singleton_values_are_scored_as_anomalies(spark, sample_dir):
    df = read_incidents(spark, sample_dir)
    top_pair = (
        df.dropna().groupBy("block", "iucr").count().orderBy("count", "iucr").tail(1)[0]
    )
    original = (
        df.where((df.block == top_pair.block) & (df.iucr == top_pair.iucr))
        .first()
        .asDict()
    )
    # The errors are synthetic.
    century_early = original["occurred_at"] - timedelta(days=36_525)
    errors = [{"iucr": "Z9Q7"}, {"occurred_at": century_early}, {"block": "QQQQ"}]
    injected = [
        original | error | {"incident_id": -n} for n, error in enumerate(errors)
    ]
    scores = score_anomalies(
        df.union(make_incident_df(spark, injected)), get_context_value_pairs()
    )

    block_row, time_row, code_row = (
        scores.where("incident_id <= 0").orderBy("incident_id").collect()
    )
    assert max(code_row.rank, time_row.rank) <= 0.01 * scores.count()
    assert block_row.oddness > 0 and block_row.main_reason == "rare_block"
    assert scores.where("(oddness = 0) <> isnull(main_reason)").count() == 0


def test_every_incident_is_ranked_by_anomaly_score(spark, awkward_dir):
    scores = unusual_incident_scores(spark, awkward_dir).toPandas()
    assert len(scores) == len(
        fetch_sql_rows(awkward_dir, "SELECT DISTINCT incident_id FROM incidents")
    )
    assert (scores["rank"] == scores.oddness.rank(method="min", ascending=False)).all()


def simulate_contagion(branching_ratio, days=400, seed=8):
    """Simulate incidents on a non-uniform 30 x 30 grid that trigger others nearby within a week."""
    rng = np.random.default_rng(seed)
    cell_weights = rng.gamma(2, size=900)
    cells = rng.choice(900, 20 * days, p=cell_weights / cell_weights.sum())
    generation = np.c_[cells // 30, cells % 30, rng.integers(0, days, len(cells))]
    events = []
    while len(generation):
        events.extend(generation.tolist())
        parents = generation.repeat(
            rng.poisson(branching_ratio, len(generation)), axis=0
        )
        offsets = rng.choice([-1, 0, 1], (len(parents), 2), p=[0.1, 0.8, 0.1])
        generation = parents + np.c_[offsets, rng.integers(1, 8, len(parents))]
    return [(x, y, date(2024, 1, 1) + timedelta(days=day)) for x, y, day in events]


@pytest.mark.parametrize("branching", [0.0, 0.5])
def test_risk_map_recovers_branching_ratio_and_predicts_holdout_week(spark, branching):
    events = simulate_contagion(branching)
    week_start = date(2025, 1, 20)
    training = [event for event in events if event[2] < week_start]
    holdout = [event[:2] for event in events if 0 <= (event[2] - week_start).days < 7]
    incidents = create_small_df(
        spark, training, "cell_x bigint, cell_y bigint, day date"
    )
    rows = forecast_weekly_risk(incidents).collect()

    assert rows[0].week_start == week_start
    assert rows[0].branching_ratio == pytest.approx(branching, abs=0.08)
    expected = {(row.cell_x, row.cell_y): row.expected_incidents for row in rows}
    assert sum(expected.values()) == pytest.approx(len(holdout), rel=0.25)

    def log_likelihood(weights):
        return np.mean(
            [np.log(weights[cell] / sum(weights.values())) for cell in holdout]
        )

    counts = Counter(event[:2] for event in training)
    static_map = {cell: counts[cell] + 0.1 for cell in expected}
    assert log_likelihood(expected) - log_likelihood(static_map) > (
        0.05 if branching else -0.02
    )


def test_forecast_week_follows_latest_date_excluding_outliers(spark, tmp_path, caplog):
    days = [datetime(2027, 12, 29) - timedelta(days=n) for n in range(60)] + [
        datetime(2062, 1, 1)
    ]
    rows = [incident(n, occurred_at=day) for n, day in enumerate(days)]
    first_row = self_exciting_risk_map(
        spark, write_dataset(tmp_path, incidents=rows)
    ).first()
    assert (first_row.week_start, first_row.converged) == (date(2027, 12, 30), True)
    assert "1 incidents are dated in or after" in caplog.text


def test_risk_map_uses_as_of_date_and_reports_non_convergence(spark):
    events = simulate_contagion(0.5, days=40)
    incidents = create_small_df(spark, events, "cell_x bigint, cell_y bigint, day date")
    first_row = forecast_weekly_risk(
        incidents, as_of=date(2024, 2, 1), max_steps=1
    ).first()
    assert (first_row.week_start, first_row.converged) == (date(2024, 2, 2), False)


def test_risk_map_is_a_valid_forecast(spark, data_dir):
    rows = self_exciting_risk_map(spark, data_dir).collect()
    assert len(rows) == len({(row.cell_x, row.cell_y) for row in rows}) > 0
    for row in rows:
        assert (
            row.background >= 0 and row.triggered >= 0 and 0 <= row.branching_ratio < 1
        )
        assert row.expected_incidents == pytest.approx(row.background + row.triggered)
