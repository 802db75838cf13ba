"""Wall-clock (``TIMESTAMP_NTZ``) expressions, independent of the session time zone and locale.

``date_format``, ``unix_timestamp`` and ``timestampdiff`` are avoided because they convert through
the session time zone, which shifts 02:30 on the day that daylight saving time begins.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.numbers import quotient

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
DAY_PERIODS = ("night", "morning", "afternoon", "evening")

# A month-first timestamp on a 12-hour clock, e.g. 03/05/2020 01:30:00 PM.
_EXPORT_TIMESTAMP_PATTERN = (
    r"\A\d\d?/\d\d?/(?!0000)\d{4} (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)


def wall_clock_literal(timestamp: datetime) -> Column:
    """Convert a Python datetime to a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(time: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01."""
    return quotient(
        time - wall_clock_literal(datetime(1970, 1, 1)),
        F.expr("INTERVAL '0.000001' SECOND"),
    )


def epoch_day(time: str | Column) -> Column:
    """Return wall-clock days since 1970-01-01."""
    return F.unix_date(F.to_date(time))


def day_name(time: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(time))


def is_weekend(time: Column) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday."""
    return F.weekday(time) >= DAY_NAMES.index("Saturday")


def day_period(time: Column) -> Column:
    """Bucket a timestamp into a six-hour period: night, morning, afternoon or evening."""
    return F.get(F.lit(list(DAY_PERIODS)), (F.hour(time) / 6).cast("int"))


def parse_export_time(text: Column, ignore_meridiem: bool = False) -> Column:
    """Parse a timestamp like ``03/05/2020 01:30:00 PM``.

    Other formats and invalid dates such as February 30 yield null. With ``ignore_meridiem`` the
    hour is used as written (1 to 12), matching how legacy loaders stored it.
    """
    hour_12 = F.substring(text, -11, 2).try_cast("int")
    hour_24 = hour_12 % 12 + F.when(text.endswith("PM"), 12).otherwise(0)
    timestamp = F.try_make_timestamp_ntz(
        F.substring(F.substring_index(text, "/", -1), 1, 4).try_cast("int"),
        F.substring_index(text, "/", 1).try_cast("int"),
        F.substring_index(F.substring_index(text, "/", 2), "/", -1).try_cast("int"),
        hour_12 if ignore_meridiem else hour_24,
        F.substring(text, -8, 2).try_cast("int"),
        F.substring(text, -5, 2).try_cast("int"),
    )
    return F.when(text.rlike(_EXPORT_TIMESTAMP_PATTERN), timestamp)
