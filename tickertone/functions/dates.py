"""Date and timestamp helpers. None of these expressions depends on the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    concat,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    lpad,
    overlay,
    regexp_extract,
    replace,
    rpad,
    substring_index,
    timestamp_add,
    try_to_timestamp,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MINUTES_PER_DAY = 1_440
LOOKBACK_DAYS = 16 * 365

# Capture a timestamp's local date or datetime (only if its zone suffix is absent or supported) and its UTC offset.
_LOCAL_TIME_PATTERN = r"\A\s*([+-]?[\d-]+(?:[ T][\d:.]+(?= ?(?:Z|UTC|[+-]\d\d(?::?[0-5]\d)?)?\s*\z)|(?=\s*\z)))"
_UTC_OFFSET_PATTERN = r"\A\s*[+-]?[\d-]+[ T][\d:.]+ ?([+-][\d:]+)"
_DATE_TIME_PATTERN = r"(?s)\A(.*?)([ T]\d\d?:.*)?\z"


def lookback_start(as_of: dt.date, days: int = LOOKBACK_DAYS) -> dt.date:
    """Return the start date of the lookback window that ends at ``as_of``."""
    return as_of - dt.timedelta(days=days)


def day_to_epoch(day: dt.date) -> int:
    """Return the epoch seconds at midnight UTC on the given date."""
    return (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def epoch_to_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_day(ts: Column, data_type: str = "timestamp_ntz") -> Column:
    """Return the UTC date of a ``timestamp_ntz`` in UTC, a ``timestamp`` or a timestamp ``string``.

    Local midnight at an exchange with a positive UTC offset therefore maps to the previous date.
    """
    if data_type == "timestamp":
        return epoch_to_day(unix_seconds(ts))
    return (parse_stamp(ts) if data_type == "string" else ts).cast("date")


def to_exchange_time(utc_time: Column, offset_minutes: Column) -> Column:
    return timestamp_add("MINUTE", offset_minutes, utc_time)


def last_day_before_session(trade_date: Column, offset_minutes: Column) -> Column:
    """Return the last complete UTC date as of the start of ``trade_date`` in exchange local time."""
    return date_sub(trade_date, ceil(offset_minutes / MINUTES_PER_DAY).cast("int") + 1)


def format_exchange_timestamp(utc_time: Column, offset_minutes: Column) -> Column:
    """Exchange time in whole seconds with its offset, as in ``2024-01-08 00:00:00+05:30``."""
    # Cast to string, because date_format converts through the session time zone and shifts times in its DST gap.
    local_time = substring_index(
        to_exchange_time(utc_time, offset_minutes).cast("string"), ".", 1
    )
    abs_offset = F.abs(offset_minutes)
    hours, minutes = (
        lpad(part.cast("string"), 2, "0")
        for part in (floor(abs_offset / 60), abs_offset % 60)
    )
    return concat(
        local_time,
        when(offset_minutes < 0, "-").otherwise("+"),
        hours,
        lit(":"),
        minutes,
    )


def parse_stamp(text: Column) -> Column:
    """Parse an ISO date or timestamp into a ``timestamp_ntz`` in UTC.

    The zone suffix is optional and may be ``Z``, ``UTC`` or an offset such as ``+05:30``, ``+0530`` or ``-04``.
    Invalid timestamps and other zone formats return null.
    """
    offset = rpad(
        replace(regexp_extract(text, _UTC_OFFSET_PATTERN, 1), lit(":")), 5, "0"
    )
    offset_interval = overlay(offset, lit(":"), 4, 0).try_cast(
        "interval hour to minute"
    )
    return (
        regexp_extract(text, _LOCAL_TIME_PATTERN, 1).try_cast("timestamp_ntz")
        - offset_interval
    )


def to_iso_timestamp(text: Column, date_format: Column) -> Column:
    """Convert a timestamp string's date part from a Spark pattern, such as ``dd.MM.yyyy`` or ``d-MMM-yyyy``, to ISO.

    Any trailing time and offset are left unchanged. Returns null if the date is invalid or doesn't match the pattern.
    """
    date_part, time_part = (
        regexp_extract(text, _DATE_TIME_PATTERN, group) for group in (1, 2)
    )
    midnight_utc = try_to_timestamp(
        concat(date_part, lit(" Z")), concat(date_format, lit(" X"))
    )
    return concat(utc_day(midnight_utc, "timestamp").cast("string"), time_part)
