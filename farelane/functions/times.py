"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def epoch_hours(ts: Column | str) -> Column:
    """Return the fractional hours since the Unix epoch."""
    return F.unix_micros(ts) / (HOUR * MICROS_PER_SECOND)


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of the given length since the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / period_seconds)


def period_start(ts: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other fixed-length period."""
    return F.timestamp_seconds(period_index(ts, period_seconds) * period_seconds)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return F.pmod(period_index(ts, HOUR), F.lit(24)).cast("int")


def utc_week_day(ts: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(ts)) + 1


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def utc_month(ts: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``yyyy-MM``."""
    return format_month(utc_date(ts))


def format_time(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), _epoch()).cast("string")


def read_time(text: Column) -> Column:
    """Parse a UTC timestamp (the inverse of ``format_time``), returning null for an invalid date or time."""
    return F.timestamp_seconds(
        (text.try_cast("timestamp_ntz") - _epoch()).cast("bigint")
    )


def _epoch() -> Column:
    return F.expr("timestamp_ntz '1970-01-01 00:00:00'")
