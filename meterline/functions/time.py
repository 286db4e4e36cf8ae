"""Calendar and duration expressions over wall-clock (timestamp_ntz) times.

``unix_timestamp`` on a timestamp without zone reads the wall clock as
UTC, so every expression here is independent of the session time zone
and of daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven weekday labels the reports use, Monday first.
WEEKDAYS: tuple[str, ...] = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, each end first cut to its second.

    00:00:00.9 to 00:01:00.1 is 60. NULL if either end is NULL; negative
    when the end precedes the start.
    """
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def hour_of_day(ts: str | Column) -> Column:
    """Hour of the wall-clock time, 0 to 23 (int)."""
    return F.hour(_col(ts))


def weekday_abbrev(ts: str | Column) -> Column:
    """English three-letter weekday of the wall-clock time, 'Mon' to 'Sun'."""
    return F.date_format(_col(ts), "EEE")


def calendar_date(ts: str | Column) -> Column:
    """Calendar date of the wall-clock time."""
    return F.to_date(_col(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the month of the wall-clock time (date)."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts: str | Column) -> Column:
    """The Monday on or before the wall-clock date (date)."""
    return F.trunc(F.to_date(_col(ts)), "week")


def epoch_seconds_to_ntz(seconds: str | Column) -> Column:
    """Wall-clock timestamp_ntz that lies ``seconds`` after 1970-01-01 00:00:00."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=_col(seconds).cast("decimal(18,6)")
    )


def as_event_time(ts: str | Column) -> Column:
    """A wall-clock time as a TIMESTAMP instant, reading the wall clock as UTC.

    Streaming watermarks need TIMESTAMP; this keeps hour windows aligned
    to wall-clock hours whatever the session time zone is.
    """
    return F.timestamp_seconds(F.unix_timestamp(_col(ts)))


def wall_microseconds(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall-clock time."""
    fraction = F.date_part(F.lit("SECONDS"), _col(ts)) * 1_000_000 % 1_000_000
    return F.unix_timestamp(_col(ts)) * 1_000_000 + fraction.cast("bigint")
