"""Date and time arithmetic in UTC.

All calculations use epoch values, so a row gets the same date and window on every host.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_whole_seconds(duration: timedelta) -> int:
    """Convert `duration` to seconds, raising `ValueError` unless the result is a positive integer."""
    if duration < SECOND or duration % SECOND:
        raise ValueError(
            f"a period must be a positive whole number of seconds, not {duration}"
        )
    return duration // SECOND


def to_interval_string(duration: timedelta) -> str:
    """Format `duration` as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Shift `timestamp` by a fixed duration, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and `timestamp`."""
    return floor_div(unix_seconds(timestamp), to_whole_seconds(period))


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period at `period_index`."""
    return timestamp_seconds(period_index.cast("bigint") * to_whole_seconds(period))


def truncate_timestamp(timestamp: Column | str, period: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period."""
    return period_start(period_number(timestamp, period), period)


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of `timestamp` in UTC."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))
