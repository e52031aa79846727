"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Spark's ``unix_micros``, ``timestampdiff`` and ``date_trunc`` convert through the session time zone, so their
results shift across daylight saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, hour, try_add, try_multiply

EPOCH = datetime(1970, 1, 1)


def timestamp_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval_lit(value: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(f"INTERVAL {value // timedelta(microseconds=1)} MICROSECONDS")


def start_of_day(date: Column) -> Column:
    return date.cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def hours_between(start: Column, end: Column) -> Column:
    return (seconds_between(start, end) * 1_000_000).cast("double") / 3_600_000_000


def epoch_millis(timestamp: Column) -> Column:
    """Return milliseconds since the Unix epoch, rounded down. Dates are treated as midnight."""
    return floor(
        seconds_between(timestamp_lit(EPOCH), timestamp.cast("timestamp_ntz")) * 1000
    ).cast("bigint")


def from_epoch_millis(millis: Column) -> Column:
    return try_add(
        timestamp_lit(EPOCH),
        try_multiply(interval_lit(timedelta(milliseconds=1)), millis),
    )


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``. ``width`` is truncated to whole seconds."""
    seconds = (
        (timestamp - timestamp_lit(datetime.min)).cast("interval second").cast("bigint")
    )
    return floor(seconds / int(width.total_seconds()))


def is_night(timestamp: Column) -> Column:
    """Return whether the time of day is between 22:00 (inclusive) and 05:00 (exclusive)."""
    return ~hour(timestamp).between(5, 21)
