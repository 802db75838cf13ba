"""Expressions that parse a column of raw CSV text into typed fields.

Spark's CSV source maps the columns of all input files by position and parses values leniently, so
it cannot use each file's own header or report why a record is malformed. These expressions can.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.wallclock import parse_export_time

# Missing-value tokens written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_BYTE_ORDER_MARK = r"\A\x{FEFF}"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long input.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_QUOTED_CONTENT}"'
_FIELD = rf',"?+((?<="){_QUOTED_CONTENT}|[^,]*+)'
_RECORD_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = (
    rf"(?:{_BYTE_ORDER_MARK})?+(?!\r?\n|\z)({_RECORD_FIELD}(?:,{_RECORD_FIELD})*+)"
)
_UNCLOSED_QUOTE_LINE = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'
_CONTINUATION = rf'\A{_QUOTED_CONTENT}(?:\z|",|"\r?\z)'

_DIGITS = r"\A\d++\z"
_DEGREES = r"\A-?(?:\d++\.?\d*+|\.\d++)\z"


def split_records(file_text: Column) -> Column:
    """Split a file into records, dropping line terminators, empty lines and any byte order mark."""
    return F.regexp_extract_all(file_text, F.lit(_RECORD), 1)


def first_record(file_text: Column) -> Column:
    """Return the first record of a file, or null if it has none."""
    return F.nullif(F.regexp_extract(file_text, _RECORD, 1), F.lit(""))


def split_fields(record: Column) -> Column:
    """Split a record into fields and strip enclosing quotes. Embedded quotes remain escaped."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1)


def undouble_quotes(field: Column) -> Column:
    """Unescape the doubled quotes in a field."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def header_names(header: Column) -> Column:
    """Parse the column names from a header record. A null header yields an empty array."""
    fields = split_fields(F.regexp_replace(header, _BYTE_ORDER_MARK, ""))
    return F.coalesce(F.transform(fields, undouble_quotes), F.array())


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends inside a quoted field. Only a field's leading quote opens one."""
    return F.regexp_replace(line, _BYTE_ORDER_MARK, "").rlike(_UNCLOSED_QUOTE_LINE)


def is_quote_continuation(line: Column) -> Column:
    """Check whether a line can continue a quoted field, closing it properly or leaving it open."""
    return line.rlike(_CONTINUATION)


def is_present(text: Column) -> Column:
    """Check that a field is neither null nor a missing-value token."""
    return text.isNotNull() & ~text.isin(*MISSING_TOKENS)


def parse_digits(text: Column, sql_type: str) -> Column:
    """Cast a digits-only string to an integer type. Return null on other input or overflow."""
    return F.when(text.rlike(_DIGITS), text.try_cast(sql_type))


def parse_value(text: Column, sql_type: str, ignore_meridiem: bool = False) -> Column:
    """Parse a field as its declared type. Return null if it is missing or malformed."""
    match sql_type:
        case "string":
            return F.when(is_present(text), undouble_quotes(text))
        case "smallint" | "int" | "bigint":
            return parse_digits(text, sql_type)
        case "float":
            return F.when(text.rlike(_DEGREES), text.try_cast("float"))
        case "boolean":
            return F.when(
                text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean")
            )
        case "timestamp_ntz":
            return parse_export_time(text, ignore_meridiem)
    raise ValueError(f"CSV fields cannot be read as {sql_type}")
