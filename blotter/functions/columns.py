"""Helpers for quoting column names, detecting missing values and combining conditions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def missing_flags(
    df: DataFrame, columns: Iterable[str] | None = None
) -> dict[str, Column]:
    """Return a missing-value flag per column: true for null, or NaN in a floating-point column."""
    dtypes = dict(df.dtypes)

    def is_missing(name: str) -> Column:
        template = (
            "isnull({0}) OR isnan({0})"
            if dtypes[name] in ("float", "double")
            else "isnull({0})"
        )
        return F.expr(template.format(quoted(name)))

    return {
        name: is_missing(name) for name in (df.columns if columns is None else columns)
    }


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row. Conditions must not be null."""
    return reduce(operator.add, (condition.cast("int") for condition in conditions))


def count_where(condition: Column) -> Column:
    """Return an aggregate that counts the rows matching a condition.

    Unlike ``count_if``, this adds no projected column per condition, which matters for performance
    when one scan evaluates dozens of them.
    """
    return F.count(F.when(condition, 1))


def first_matching_label(labels: Mapping[object, Column]) -> Column:
    """Return the first label whose condition is true, or null if none matches."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in labels.items())
    )


def matching_labels(labels: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true."""
    label_exprs = (
        F.when(condition, label).otherwise("") for label, condition in labels.items()
    )
    return F.array_remove(F.array(*label_exprs), "")


def concat_matching_labels(
    labels: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the labels whose conditions are true, in the given order."""
    return F.concat_ws(
        separator, *(F.when(condition, label) for label, condition in labels.items())
    )
