"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
EPOCH = datetime(1970, 1, 1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def epoch_hour(dt: datetime) -> int:
    """Return the number of whole hours from the Unix epoch to ``dt``."""
    return (as_utc(dt) - EPOCH) // timedelta(hours=1)


def format_path_timestamp(dt: datetime) -> str:
    """Format ``dt`` as a UTC timestamp that is safe to use in a directory name."""
    return f"{as_utc(dt):%Y%m%dT%H%M%S}"


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``timestamp_ntz`` literal."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def in_time_range(column: str, start: datetime, end: datetime) -> Column:
    """Return whether a timestamp is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (F.col(column) >= timestamp_literal(start)) & (
        F.col(column) < timestamp_literal(end)
    )


def epoch_ms_to_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_ms / DAY_MS).cast("int"))


def add_hours(start: datetime, hours: Column) -> Column:
    """Return ``start`` plus ``hours`` as a ``timestamp_ntz``."""
    return timestamp_literal(start) + F.make_dt_interval(hours=hours.cast("int"))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. Avoids ``date_trunc``, which depends on the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from one ``timestamp_ntz`` to another, as a decimal."""
    return (end - start).cast("decimal(18,6)")
