"""Test each data quality rule on both sides of its threshold."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from blotter.operators.validation import (
    BoxViolationRate,
    DateRange,
    ValidationThresholds,
    NullRates,
    TypesKnown,
    TypesPresent,
    ValidationError,
    validate_or_raise,
    validate,
)
from blotter.preset import EXPORT_DAY, FIRST_DAY
from blotter.plans.etl.gate import validation_gate
from blotter.plans.steps.checking import check_domain_coverage
from tests.made_up import (
    NAN,
    incident,
    make_loaded_df,
    make_valid_export,
    write_dataset,
)

SECOND = timedelta(seconds=1)
DATES = DateRange(FIRST_DAY, EXPORT_DAY)


@pytest.mark.parametrize(
    ("rule", "changes", "passes"),
    [
        (DATES, [{"occurred_at": FIRST_DAY}, {"occurred_at": EXPORT_DAY}], True),
        (DATES, [{"occurred_at": FIRST_DAY - SECOND}], False),
        (DATES, [{"occurred_at": EXPORT_DAY + SECOND}], False),
        (DATES, [{"occurred_at": None}] * 200, False),
        (BoxViolationRate(), [{"latitude": 40.0}], True),
        (BoxViolationRate(), [{"latitude": 40.0, "longitude": -80.0}], False),
        (BoxViolationRate(), [{"latitude": NAN, "longitude": None}] * 9, True),
        (BoxViolationRate(), [{"latitude": 41.6, "longitude": 87.9}] * 9, True),
        (NullRates(), [{"block": None}] * 9, True),
        (NullRates(), [{"latitude": None}, {"latitude": NAN}] * 5, False),
        (TypesPresent(), [{"primary_type": "UNHEARD"}], True),
        (TypesPresent(), [{"primary_type": "THEFT"}] * 165, False),
        (TypesKnown(), [{"primary_type": "Theft"}], False),
        (TypesKnown(), [{"primary_type": None}] * 165, True),
    ],
)
def test_rule_on_200_rows(spark, rule, changes, passes):
    rows = make_valid_export(200)
    for row, change in zip(rows, changes):
        row.update(change)
    assert (not validate(make_loaded_df(spark, rows), [rule]).failures) == passes


def test_validation_error_lists_all_failed_rules_and_includes_report(spark):
    df = make_loaded_df(spark, [incident(1, district=None, latitude=0.0)])
    message = r"bounding_box.*ARSON.*null_rate \(district\)"
    with pytest.raises(ValidationError, match=message) as exc_info:
        validate_or_raise(df, ValidationThresholds().rules())
    assert list(exc_info.value.report.failures) == [
        "bounding_box",
        "type_present",
        "null_rate",
    ]
    assert len(exc_info.value.report.findings) == 17 + 2 + 1 + 36 + 17


def test_missing_column_fails_dependent_rules(spark):
    report = validate(
        make_loaded_df(spark, make_valid_export()).drop("latitude"),
        ValidationThresholds().rules(),
    )
    subjects = {
        rule: [f.subject for f in failed] for rule, failed in report.failures.items()
    }
    assert subjects == dict.fromkeys(
        ["required_column", "bounding_box", "null_rate"], ["latitude"]
    )


def test_partial_export_does_not_require_every_type(spark):
    validate_or_raise(
        make_loaded_df(spark, [incident(1)]),
        ValidationThresholds().rules(partial_export=True),
    )


def test_validation_detects_column_missing_from_source_files(spark, tmp_path):
    data_dir = write_dataset(tmp_path, incidents=make_valid_export())
    path = f"{data_dir}/incidents.parquet"
    pq.write_table(pq.read_table(path).drop_columns("block"), path)
    blocking_failures = validation_gate(spark, data_dir).where(
        "stops_run AND source = 'incidents'"
    )
    assert blocking_failures.select("rule", "failures").collect() == [
        ("required_column", 1)
    ]


def test_domain_coverage_handles_many_known_types(spark, tmp_path):
    types = [{"primary_type": f"TYPE {n}"} for n in range(1000)] + [
        {"primary_type": "THEFT"}
    ]
    data_dir = write_dataset(tmp_path, incidents=make_valid_export(), known_types=types)
    findings = check_domain_coverage(spark, data_dir).collect()
    assert (len(findings), sum(finding.passed for finding in findings)) == (1001, 1)
