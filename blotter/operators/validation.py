"""Table-level data quality rules, evaluated in a single scan."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import preset
from blotter.functions.columns import count_where, missing_flags
from blotter.functions.geometry import BoundingBox
from blotter.functions.wallclock import wall_clock_literal
from blotter.schema import LOADED_COLUMNS
from blotter.session import create_small_df


class RuleResult(NamedTuple):
    """The result of one rule for one subject. A metric that cannot be computed is None and fails."""

    rule: str
    subject: str
    observed: float | None
    threshold: float | None
    passed: bool


class Rule(ABC):
    """A data quality rule that defines aggregate metrics and evaluates their values."""

    name: ClassVar[str]

    def inputs(self) -> Sequence[str]:
        """Return the columns required to compute the rule's metrics."""
        return ()

    def measures(self, df: DataFrame) -> list[Column]:
        """Return the aggregate expressions to compute over ``df``."""
        return []

    @abstractmethod
    def judge(
        self, metrics: Sequence[int], row_count: int, columns: list[str]
    ) -> Iterator[RuleResult]:
        """Yield results from the computed metrics and the input's row count and columns."""


@dataclass(frozen=True)
class RequiredColumns(Rule):
    """Check that all required columns exist (case-sensitive). Extra columns are allowed."""

    name = "required_column"
    required: Sequence[str] = LOADED_COLUMNS

    def judge(self, metrics, row_count, columns):
        for column in self.required:
            yield RuleResult(
                self.name, column, float(column in columns), 1, column in columns
            )


@dataclass(frozen=True)
class DateRange(Rule):
    """Require at least one non-null timestamp, and none before ``earliest`` or after ``latest``."""

    name = "date_range"
    earliest: datetime
    latest: datetime
    column: str = "occurred_at"

    def inputs(self):
        return (self.column,)

    def measures(self, df):
        ts = F.col(self.column)
        is_early = ts < wall_clock_literal(self.earliest)
        is_late = ts > wall_clock_literal(self.latest)
        return [F.count(ts), count_where(is_early), count_where(is_late)]

    def judge(self, metrics, row_count, columns):
        non_null_count, early_count, late_count = metrics
        yield RuleResult(
            self.name, "early", early_count, 0, non_null_count > 0 and early_count == 0
        )
        yield RuleResult(
            self.name, "late", late_count, 0, non_null_count > 0 and late_count == 0
        )


@dataclass(frozen=True)
class BoxViolationRate(Rule):
    """Check that bounding box violations, counted per axis, stay below ``max_percent`` of rows."""

    name = "bounding_box"
    box: BoundingBox = preset.CITY_BOX
    max_percent: float = preset.MAX_BOX_VIOLATION_PERCENT

    def inputs(self):
        return (self.box.latitude_column, self.box.longitude_column)

    def measures(self, df):
        return [F.sum(self.box.violations())]

    def judge(self, metrics, row_count, columns):
        yield _rate_result(
            self.name, "all", 100 * (metrics[0] or 0), row_count, self.max_percent
        )


@dataclass(frozen=True)
class TypesPresent(Rule):
    """Check that every known type occurs, which helps detect truncated exports."""

    name = "type_present"
    known: Sequence[str] = preset.KNOWN_TYPES
    column: str = "primary_type"

    def inputs(self):
        return (self.column,)

    def measures(self, df):
        column = F.col(self.column)
        return [count_where(column == value) for value in self.known]

    def judge(self, metrics, row_count, columns):
        for value, count in zip(self.known, metrics, strict=True):
            yield RuleResult(self.name, value, count, 0, count > 0)


@dataclass(frozen=True)
class TypesKnown(Rule):
    """Check that no unknown type occurs. Suits partial exports, where rare types may be absent."""

    name = "type_known"
    known: Sequence[str] = preset.KNOWN_TYPES
    column: str = "primary_type"

    def inputs(self):
        return (self.column,)

    def is_unknown(self) -> Column:
        """Return a predicate for rows whose type is non-null and not in ``known``."""
        return F.col(self.column).isNotNull() & ~F.col(self.column).isin(
            list(self.known)
        )

    def measures(self, df):
        return [count_where(self.is_unknown())]

    def judge(self, metrics, row_count, columns):
        yield RuleResult(self.name, self.column, metrics[0], 0, metrics[0] == 0)


@dataclass(frozen=True)
class NullRates(Rule):
    """Check that each column's null/NaN rate is below a limit. Missing columns count as all null."""

    name = "null_rate"
    max_rate: float = preset.MAX_NULL_RATE
    columns: Sequence[str] = LOADED_COLUMNS

    def measures(self, df):
        flags = missing_flags(df, set(self.columns) & set(df.columns))
        return [count_where(flags.get(column, F.lit(True))) for column in self.columns]

    def judge(self, metrics, row_count, columns):
        for column, null_count in zip(self.columns, metrics, strict=True):
            yield _rate_result(self.name, column, null_count, row_count, self.max_rate)


@dataclass(frozen=True)
class Report:
    """Validation results for all rules, in rule order."""

    findings: Sequence[RuleResult]

    @property
    def failures(self) -> dict[str, list[RuleResult]]:
        """Failed results grouped by rule, in order of first failure."""
        failures = {}
        for result in self.findings:
            if not result.passed:
                failures.setdefault(result.rule, []).append(result)
        return failures

    def enforced(self) -> "Report":
        """Return this report, or raise :class:`ValidationError` if any rule failed."""
        if self.failures:
            raise ValidationError(self)
        return self

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per result."""
        schema = "rule string, subject string, observed double, threshold double, passed boolean"
        return create_small_df(spark, self.findings, schema)


class ValidationError(Exception):
    """Raised when quality rules fail. The message lists them, and ``report`` has all results."""

    def __init__(self, report: Report):
        messages = (
            f"{rule} ({', '.join(result.subject for result in results)})"
            for rule, results in report.failures.items()
        )
        super().__init__(f"validation failed: {'; '.join(messages)}")
        self.report = report


def _start_of_today() -> datetime:
    return datetime.fromordinal(date.today().toordinal())


@dataclass(frozen=True)
class ValidationThresholds:
    """Data quality thresholds for whole inputs as well as individual files, slices and days.

    Dates are valid from ``first_day`` to ``as_of``, which defaults to the start of today.
    """

    as_of: datetime = field(default_factory=_start_of_today)
    first_day: datetime = preset.FIRST_DAY
    box: BoundingBox = preset.CITY_BOX
    max_box_violation_percent: float = preset.MAX_BOX_VIOLATION_PERCENT
    max_null_rate: float = preset.MAX_NULL_RATE
    known_types: Sequence[str] = preset.KNOWN_TYPES

    def rules(
        self, columns: Sequence[str] = LOADED_COLUMNS, partial_export: bool = False
    ) -> list[Rule]:
        """Return the five quality gate rules in order, with null rates checked on ``columns``."""
        type_rule = TypesKnown if partial_export else TypesPresent
        return [
            RequiredColumns(),
            DateRange(self.first_day, self.as_of),
            BoxViolationRate(self.box, self.max_box_violation_percent),
            type_rule(self.known_types),
            NullRates(self.max_null_rate, columns),
        ]

    def allows_box_violations(self, violations: Column, row_count: Column) -> Column:
        """Check whether a group's bounding box violation rate is below the threshold."""
        return (
            F.try_divide(violations * 100, row_count) < self.max_box_violation_percent
        )

    def allows_null_rate(self, rate: Column) -> Column:
        """Check whether a column's null rate is below the threshold."""
        return rate < self.max_null_rate


def rule_metrics(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Combine all rule metrics into one aggregate, whose value is passed to :func:`build_report`."""
    exprs_by_rule = (
        [] if _missing_columns(rule, df.columns) else rule.measures(df)
        for rule in rules
    )
    return F.struct(F.count("*"), *(F.array(*exprs) for exprs in exprs_by_rule))


def build_report(
    df: DataFrame,
    rules: Sequence[Rule],
    metrics: Sequence,
    offered: list[str] | None = None,
) -> Report:
    """Build a report from the value of :func:`rule_metrics`. Rules with missing input columns fail.

    ``offered`` lists the columns actually present in the source, if a reader filled in others.
    """
    (row_count, *values_by_rule), results = metrics, []
    for rule, values in zip(rules, values_by_rule, strict=True):
        if missing := _missing_columns(rule, df.columns):
            results.extend(
                RuleResult(rule.name, name, None, None, False) for name in missing
            )
        else:
            results.extend(rule.judge(values, row_count, offered or df.columns))
    return Report(results)


def validate(
    df: DataFrame, rules: Sequence[Rule], offered: list[str] | None = None
) -> Report:
    """Evaluate all rules in one scan and return the report."""
    return build_report(df, rules, df.agg(rule_metrics(df, rules)).first()[0], offered)


def validate_or_raise(
    df: DataFrame, rules: Sequence[Rule], offered: list[str] | None = None
) -> Report:
    """Run :func:`validate` and raise :class:`ValidationError` if any rule fails."""
    return validate(df, rules, offered).enforced()


def _missing_columns(rule: Rule, columns: list[str]) -> list[str]:
    return [name for name in rule.inputs() if name not in columns]


def _rate_result(
    rule: str, subject: str, numerator: int, row_count: int, threshold: float
) -> RuleResult:
    rate = numerator / row_count if row_count else None
    return RuleResult(
        rule, subject, rate, threshold, rate is not None and rate < threshold
    )
