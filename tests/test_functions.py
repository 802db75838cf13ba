"""Edge case tests for column expressions."""

from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from blotter.functions.csv_text import MISSING_TOKENS, parse_value
from blotter.functions.numbers import floor_div, fraction_sort_key, percentage
from blotter.functions.wallclock import day_name, epoch_micros, parse_export_time
from blotter.session import create_small_df, temporary_settings
from tests.made_up import DST_GAP_TIMESTAMP


def evaluate_expression(spark, expression, values, sql_type="string"):
    df = create_small_df(spark, [(value,) for value in values], f"value {sql_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def test_percentage_is_exact_for_all_small_counts(spark):
    pairs = [(part, whole) for whole in range(1, 200) for part in range(whole + 1)]
    df = create_small_df(spark, pairs, "part bigint, whole bigint")
    for part, whole, actual in df.select("*", percentage(df.part, df.whole)).collect():
        assert actual * 100 == int(Fraction(10_000 * part, whole) + Fraction(1, 2))


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    lower = (10**12, 3 * 10**12 + 1)
    higher = (10**12 + 1, 3 * 10**12 + 4)
    assert lower[0] / lower[1] == higher[0] / higher[1]
    df = create_small_df(spark, [(1, 3), higher, lower], "part bigint, whole bigint")
    sorted_rows = df.orderBy(fraction_sort_key(df.part, df.whole)).collect()
    assert sorted_rows == [lower, higher, (1, 3)]


def test_floor_div_rounds_toward_negative_infinity(spark):
    values = [-1001, -1000, -1, 0, 999, 1000, 2**63 - 1, -(2**63)]
    actual = evaluate_expression(
        spark, lambda value: floor_div(value, 1000), values, "bigint"
    )
    assert actual == [value // 1000 for value in values]


@pytest.mark.parametrize(
    ("ignore", "hours"), [(False, [13, 0, 12, 9]), (True, [1, 12, 12, 9])]
)
def test_parse_export_time_applies_meridiem_unless_ignored(spark, ignore, hours):
    texts = ["03/05/2020 01:30:00 PM", "03/05/2020 12:05:00 AM", "3/5/2020 12:05:00 PM"]
    texts.append("3/5/2020 9:05:00 AM")
    assert (
        evaluate_expression(
            spark, lambda text: F.hour(parse_export_time(text, ignore)), texts
        )
        == hours
    )


def test_preserves_timestamps_in_dst_gap(spark):
    assert evaluate_expression(
        spark, parse_export_time, ["03/08/2020 02:30:00 AM"]
    ) == [DST_GAP_TIMESTAMP]
    seconds = (DST_GAP_TIMESTAMP - datetime(1970, 1, 1)).total_seconds()
    assert evaluate_expression(
        spark, epoch_micros, [DST_GAP_TIMESTAMP], "timestamp_ntz"
    ) == [seconds * 10**6]
    assert evaluate_expression(
        spark, day_name, [DST_GAP_TIMESTAMP, None], "timestamp_ntz"
    ) == ["Sunday", None]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("sql_type", "readable", "unreadable"),
    [
        (
            "smallint",
            {"011": 11, "32767": 32767},
            ["32768", "-1", "+1", "1.0", " 1", "1\n", "x"],
        ),
        ("float", {"-87.5": -87.5, "42": 42.0}, ["4e1", "inf", "1f", "-", ".", "+1"]),
        ("boolean", {"TRUE": True, "fAlse": False}, ["t", "yes", "1", " true"]),
        ("string", {" NA": " NA", "na": "na"}, []),
        (
            "timestamp_ntz",
            {"2/29/2020 11:59:59 PM": datetime(2020, 2, 29, 23, 59, 59)},
            [
                "02/29/2021 01:00:00 AM",
                "13/01/2020 01:00:00 AM",
                "01/01/2020 01:00:60 AM",
                "x",
            ],
        ),
    ],
)
def test_values_are_parsed_strictly(spark, ansi, sql_type, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, *MISSING_TOKENS])
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate_expression(
            spark, lambda text: parse_value(text, sql_type), expected
        )
    assert dict(zip(expected, actual)) == expected
