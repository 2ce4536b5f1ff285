"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return F.expr(f"INTERVAL {hours:d} HOURS")


def calendar_days_between(start: Column | str, end: Column | str) -> Column:
    """Return calendar days from ``start`` to ``end``; 23:00 to 01:00 counts as 1."""
    return F.datediff(end, start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return whole 24-hour days from ``start`` to a later ``end``; 23:00 to 01:00 counts as 0."""
    return F.floor(whole_seconds_between(start, end) / SECONDS_PER_DAY).cast("int")


def fractional_hours_between(start: Column | str, end: Column | str) -> Column:
    """Return hours from ``start`` to ``end`` with microsecond precision."""
    seconds = (_to_column(end) - _to_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / SECONDS_PER_HOUR


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return whole seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return whole_seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp, "month")


def next_month_start(timestamp: Column | str) -> Column:
    """Return the first day of the following month as a date."""
    return F.add_months(month_start(timestamp), 1)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of month boundaries crossed from ``start`` to ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    midnight = _to_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))
