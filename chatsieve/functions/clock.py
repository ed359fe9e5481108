"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS

_MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of length `seconds` that contains the timestamp."""
    micros = unix_micros(timestamp)
    bucket_micros = lit(seconds * _MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(time_bucket(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * _MICROS_PER_SECOND)


def is_within_seconds(seconds: int, start: Column | str, end: Column | str) -> Column:
    """Return whether `end` is at most `seconds` after `start`, or null if either is null."""
    return unix_micros(end) - unix_micros(start) <= seconds * _MICROS_PER_SECOND
