"""Parse raw CSV records from any source into typed incident rows.

A DataFrame of *raw records* has the columns ``record`` (the raw text) and ``layout`` (the positions
of the loaded columns in that record's header). Other columns are passed through.
"""

import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.columns import count_true, first_matching_label
from blotter.functions.csv_text import (
    header_names,
    is_present,
    parse_value,
    split_fields,
)
from blotter.schema import LOADED_COLUMNS, LOADED_FIELDS


class ParseErrorReason(NamedTuple):
    """The reason a record is malformed and the header name of the affected column."""

    reason: str
    column_name: str | None


# All parse errors, in order of precedence. A record's ``fault`` is an index into this tuple.
PARSE_ERROR_REASONS = (
    *(ParseErrorReason("missing_column", field.header) for field in LOADED_FIELDS),
    ParseErrorReason("field_count", None),
    *(
        ParseErrorReason("unreadable_value", field.header)
        for field in LOADED_FIELDS
        if field.type != "string"
    ),
    *(
        ParseErrorReason("missing_value", field.header)
        for field in LOADED_FIELDS
        if field.required
    ),
)


class MalformedRecordError(Exception):
    """Raised when a strict read encounters records that cannot be parsed."""

    def __init__(self, fault: ParseErrorReason, records: int):
        column_suffix = f" in column {fault.column_name}" if fault.column_name else ""
        super().__init__(
            f"{records} malformed CSV record(s): {fault.reason}{column_suffix}"
        )
        self.fault = fault


def parse_header_layout(header: Column) -> Column:
    """Parse a header line into a ``layout`` struct.

    ``width`` is the field count, ``indexes`` holds each loaded column's position (-1 if missing),
    and ``fault`` is the error code applied to all records if a loaded column is missing.
    """

    def build_layout(names: Column) -> Column:
        headers = F.lit([field.header for field in LOADED_FIELDS])
        indexes = F.transform(
            headers, lambda name: (F.array_position(names, name) - 1).cast("int")
        )
        error_code = (F.nullifzero(F.array_position(indexes, -1)) - 1).cast("int")
        width = F.size(names)
        return F.struct(
            width.alias("width"), indexes.alias("indexes"), error_code.alias("fault")
        )

    # Binding the names to a lambda variable splits the header once rather than once per column.
    return F.transform(F.array(header_names(header)), build_layout)[0].alias("layout")


def extract_fields(records: DataFrame) -> DataFrame:
    """Replace ``layout`` with loaded columns as strings, ``header_fault`` and ``wrong_width``."""
    split_df = records.withColumn("_fields", split_fields(F.col("record")))
    return split_df.selectExpr(
        *(name for name in records.columns if name != "layout"),
        *(
            f"get(_fields, layout.indexes[{i}]) AS {name}"
            for i, name in enumerate(LOADED_COLUMNS)
        ),
        "layout.fault AS header_fault",
        "size(_fields) <> layout.width AS wrong_width",
    )


def cast_records(records: DataFrame, ignore_meridiem: bool = False) -> DataFrame:
    """Cast raw records permissively, setting unparseable values to null.

    Adds the loaded columns, an ``unreadable_values`` count, and ``fault``, the record's first error
    code or null if it is well-formed. Only malformed records retain their raw text.
    """
    passthrough_cols = [name for name in records.columns if name != "layout"]
    cast_exprs, error_flags, record_struct = _build_cast_expressions(ignore_meridiem)
    # The generator blocks predicate pushdown. A filter pushed into the projections would split the
    # record again for every column it references.
    return (
        extract_fields(records)
        .withColumns(cast_exprs)
        .withColumns(error_flags)
        .select(*passthrough_cols, F.inline(F.array(record_struct)))
        .withColumn("record", F.when(F.col("fault").isNotNull(), F.col("record")))
    )


def filter_well_formed(typed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return well-formed records, selecting ``extra_cols`` followed by the loaded columns."""
    return typed_df.where(F.col("fault").isNull()).select(*extra_cols, *LOADED_COLUMNS)


def malformed(typed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return malformed records with their raw text, error ``reason`` and ``column_name``."""
    reasons, column_names = (
        F.get(F.lit(list(values)), "fault") for values in zip(*PARSE_ERROR_REASONS)
    )
    return typed_df.where(F.col("fault").isNotNull()).select(
        *extra_cols,
        "record",
        reasons.alias("reason"),
        column_names.alias("column_name"),
    )


@functools.cache
def _build_cast_expressions(
    ignore_meridiem: bool,
) -> tuple[dict[str, Column], dict[str, Column], Column]:
    """Build the cast expressions, the cast failure flags and the output record struct."""
    cast_exprs, error_flags = {}, {}
    checks = {ParseErrorReason("field_count", None): F.col("wrong_width")}
    for name, header, sql_type, _, required in LOADED_FIELDS:
        cast_exprs[f"_{name}"] = parse_value(F.col(name), sql_type, ignore_meridiem)
        if sql_type != "string":
            error_flags[f"_bad_{name}"] = F.isnull(f"_{name}") & is_present(F.col(name))
            checks[ParseErrorReason("unreadable_value", header)] = F.col(f"_bad_{name}")
        if required:
            checks[ParseErrorReason("missing_value", header)] = F.isnull(f"_{name}")

    checks_by_code = {
        code: checks[error]
        for code, error in enumerate(PARSE_ERROR_REASONS)
        if error in checks
    }
    record_struct = F.struct(
        *(F.col(f"_{name}").alias(name) for name in LOADED_COLUMNS),
        count_true(map(F.col, error_flags)).alias("unreadable_values"),
        F.coalesce("header_fault", first_matching_label(checks_by_code)).alias("fault"),
    )
    return cast_exprs, error_flags, record_struct
