"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert such values through the session time zone, which
shifts those that fall into a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

# How far a handset timestamp may be ahead of the arrival time and still be considered valid.
MAX_CLOCK_SKEW = MINUTE
HANDSET_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def time_literal(timestamp: datetime) -> Column:
    """Return a UTC ``TIMESTAMP_NTZ`` literal. A naive datetime is treated as UTC."""
    utc = timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())
    return F.lit(utc.isoformat()).cast("timestamp_ntz")


def in_range(
    timestamp: Column, since: datetime | None, until: datetime | None
) -> Column:
    """Check whether ``since <= timestamp < until``. A bound of ``None`` leaves that side unbounded."""
    after_start = F.lit(True) if since is None else timestamp >= time_literal(since)
    return (
        after_start
        if until is None
        else after_start & (timestamp < time_literal(until))
    )


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return F.call_function("div", timestamp - time_literal(EPOCH), F.lit(MICROSECOND))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``TIMESTAMP`` to ``TIMESTAMP_NTZ`` in UTC."""
    return time_literal(EPOCH) + F.lit(MICROSECOND) * F.unix_micros(timestamp)


def utc_now() -> Column:
    """Return the current UTC time. In a stream this is the micro-batch timestamp, which is stable across retries."""
    return to_utc_ntz(F.current_timestamp())


def tumbling_window_start(timestamp: Column, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    return timestamp - F.lit(MICROSECOND) * F.pmod(
        epoch_micros(timestamp), F.lit(duration // MICROSECOND)
    )


def event_time(text: Column) -> Column:
    """Parse a handset timestamp strictly as ``yyyy-MM-dd HH:mm:ss``, returning null if it is invalid."""
    return F.when(text.rlike(HANDSET_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers and windows."""
    return f"{duration.total_seconds():f} seconds"
