"""Standalone validation stage."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.validation import (
    DateRange,
    Report,
    Rule,
    ValidationError,
    validate_or_raise,
)
from blotter.session import create_small_df
from blotter.sources.dataset import read_limits, read_loaded_columns, get_stored_columns


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the incident snapshot and the change feed, and return each rule's result.

    ``failures`` counts out-of-range rows for the date rule, and failed findings for the others.
    ``stops_run`` marks an input's first failed rule.
    """
    rules = read_limits(spark, data_dir).rules()
    results = []
    for source in ("incidents", "incident_updates"):
        df = read_loaded_columns(spark, data_dir, source)
        try:
            report = validate_or_raise(
                df, rules, offered=get_stored_columns(spark, data_dir, source)
            )
        except ValidationError as error:
            report = error.report
        results.extend(
            (source, *result) for result in _iter_rule_results(report, rules)
        )
    schema = (
        "source string, rule string, failures bigint, passed boolean, stops_run boolean"
    )
    return create_small_df(spark, results, schema)


def _iter_rule_results(
    report: Report, rules: Sequence[Rule]
) -> Iterator[tuple[str, int, bool, bool]]:
    first_failed_rule = next(iter(report.failures), None)
    for rule in rules:
        failures = report.failures.get(rule.name, [])
        failure_count = len(failures)
        if failures and isinstance(rule, DateRange):
            failure_count = sum(finding.observed or 0 for finding in failures) or 1
        yield rule.name, failure_count, not failures, rule.name == first_failed_rule
