"""Arithmetic on `timestamp_ntz` values that does not depend on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shardtide.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)


def timestamp(dt: datetime) -> Column:
    """Build a `timestamp_ntz` literal in UTC. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a `timestamp_ntz` literal."""
    return timestamp(datetime.now(UTC))


def elapsed_ms(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole milliseconds elapsed; 0 if the clock went backwards, null for null input."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return F.when(seconds < 0, 0).otherwise(seconds * 1000).cast("bigint")


def truncate_to_day(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the day."""
    return as_column(ts).cast("date").cast("timestamp_ntz")


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(ts) + F.make_dt_interval(hours=F.hour(ts))


def as_instant(ts: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp_ltz`, which watermarks require."""
    seconds = (as_column(ts) - timestamp(EPOCH)).cast("decimal(18,6)")
    return F.timestamp_seconds(seconds)


def as_utc(instant: ColumnOrName) -> Column:
    """Convert a `timestamp_ltz` to a UTC `timestamp_ntz`. Inverse of `as_instant`."""
    return timestamp(EPOCH) + F.unix_micros(instant) * F.lit(timedelta(microseconds=1))
