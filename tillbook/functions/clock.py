"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone, which shifts
timestamps around daylight saving transitions. These expressions avoid that shift.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_token() -> str:
    """Format the current UTC time for use in a name."""
    return f"{utc_now():%Y%m%dT%H%M%S%f}"


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def transaction_month() -> Column:
    """Truncate ``transaction_date`` to the first day of its month, aliased as ``transaction_month``."""
    return month_start("transaction_date").alias("transaction_month")


def timestamp_matches_date() -> Column:
    """Return whether a fact row's timestamp falls on its ``transaction_date`` and can therefore be trusted."""
    return F.col("transaction_timestamp").cast("date") == F.col("transaction_date")


def has_fractional_seconds(timestamp: Column) -> Column:
    """Return whether the timestamp has a nonzero sub-second component."""
    return F.unix_micros(timestamp.cast("timestamp_ltz")) % 1_000_000 != 0


def midnight(day: Column) -> Column:
    return day.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    return midnight(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated to an integer."""
    return (end - start).cast("bigint")


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column) -> Column:
    return whole_seconds_between(_epoch(), timestamp)


def as_event_time(timestamp: Column) -> Column:
    """Interpret a wall-clock ``timestamp`` as a UTC instant, since watermarks require an instant."""
    return F.timestamp_seconds(epoch_seconds(timestamp))


def from_event_time(event_time: Column) -> Column:
    """Convert an event time back to a wall-clock timestamp; the inverse of ``as_event_time``."""
    return _epoch() + F.unix_seconds(event_time).cast("interval second")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
