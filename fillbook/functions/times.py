"""UTC date and time functions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return F.timestamp_micros(period_number(timestamp, duration) * to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_text(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss`` in UTC, truncating fractional seconds."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", period_number(timestamp, SECOND), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))


def utc_time_of_day(timestamp: Column | str) -> Column:
    """Format a timestamp as ``HH:mm:ss`` in UTC, truncating fractional seconds."""
    return F.substring_index(utc_text(timestamp), "T", -1)
