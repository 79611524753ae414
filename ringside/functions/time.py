"""Timestamp and duration helpers. They use epoch time, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringside.functions import ColumnOrName
from ringside.functions.text import matches_fully

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Options that make Spark's JSON and CSV writers output UTC timestamps with full microsecond precision.
UTC_MICROS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# An ISO 8601 timestamp with a required UTC offset. Spark's cast also accepts strings without one.
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid or has no UTC offset."""
    return F.when(matches_fully(text, _TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def floor_time(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round `timestamp` down to a UTC-aligned multiple of `seconds`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def ceil_time(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round `timestamp` up to a UTC-aligned multiple of `seconds`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def add_seconds(timestamp: ColumnOrName, seconds: float) -> Column:
    """Add a fixed number of seconds to `timestamp`."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + round(seconds * MICROS_PER_SECOND)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def newest_first(timestamp: ColumnOrName) -> Column:
    """Return a sort key that puts the latest `timestamp` first when sorted ascending."""
    return -F.unix_micros(timestamp)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format `timestamp` in UTC with second precision, e.g. `2026-03-11 19:59:50+00`."""
    utc_ntz = F.timestamp_add(
        "SECOND",
        F.unix_seconds(timestamp),
        F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
    )
    return F.concat(utc_ntz.cast("string"), F.lit("+00"))


def utc_now() -> datetime:
    """Return the current time as a timezone-aware UTC datetime."""
    return datetime.now(timezone.utc)
