"""Date and time arithmetic in UTC.

Everything is computed from epoch offsets, which is cheap and gives the same result in every
session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    year,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime | None) -> datetime:
    """Convert to UTC. Naive datetimes are treated as UTC; ``None`` gives the current second."""
    if dt is None:
        return datetime.now(UTC).replace(microsecond=0)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime | None) -> Column:
    """Return a timestamp literal that Spark can push down to a scan."""
    return timestamp_micros(lit(to_micros(to_utc(dt) - EPOCH)))


def add_interval(timestamp: Column | str, interval: timedelta) -> Column:
    """Add a fixed-length interval to ``timestamp``, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(interval))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def to_utc_date(time: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def to_utc_month(time: Column | str) -> Column:
    """Return the UTC month as a yyyyMM integer."""
    date = to_utc_date(time)
    return year(date) * 100 + month(date)


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(floor(unix_seconds(time) / HOUR.total_seconds()), lit(24)).cast("int")


def format_utc(time: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(time), epoch).cast("string")
