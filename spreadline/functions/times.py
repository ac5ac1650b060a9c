"""Arithmetic, parsing and formatting for UTC `timestamp_ntz` values.

These helpers never cast to a timezone-aware timestamp, so results do not depend on the session
time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_extract,
    replace,
    rpad,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
ZERO_DURATION = timedelta(0)

_EPOCH = datetime(1970, 1, 1)
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt if dt.tzinfo is None else dt.astimezone(UTC).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal, normalized with `as_utc`."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def interval_text(length: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{length // MICROSECOND} microseconds"


def bucket_start(time: Column | str, width: timedelta) -> Column:
    """Return the start of the clock-aligned tumbling window containing `time`.

    Spark allows one time window per projection and drops rows with a null timestamp.
    """
    return window(time, interval_text(width))["start"]


def next_tick(time: Column, interval: timedelta) -> Column:
    """Return the first clock-aligned tick at or after `time`. Same caveats as `bucket_start`."""
    return window(time - MICROSECOND, interval_text(interval))["end"]


def within_last(time: Column, lookback: timedelta, now: datetime) -> Column:
    """Check whether `time` is in the half-open interval `(now - lookback, now]`."""
    return (time > timestamp_literal(now) - lookback) & (time <= timestamp_literal(now))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return ((time - timestamp_literal(_EPOCH)).cast("decimal(18,6)") * 1_000_000).cast(
        "long"
    )


def with_zone(time: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to a timezone-aware timestamp."""
    return timestamp_micros(epoch_micros(time))


def without_zone(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC `timestamp_ntz`."""
    return timestamp_literal(_EPOCH) + lit(MICROSECOND) * unix_micros(timestamp)


def bucket_index(start: Column, width: timedelta) -> Column:
    """Return the index of the bucket beginning at `start`, counted from the Unix epoch."""
    seconds = (start - timestamp_literal(_EPOCH)).cast("long")
    return call_function("div", seconds, lit(width // SECOND))


def parse_time_text(text: Column) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.ffffff]`; return null for other formats and invalid dates."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def time_text(time: Column, separator: str = "T") -> Column:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS`, with six-digit microseconds if nonzero."""
    text = time.cast("string")
    full_length = len("YYYY-MM-DD HH:MM:SS.ffffff")
    padded = when(text.contains("."), rpad(text, full_length, "0")).otherwise(text)
    return replace(padded, lit(" "), lit(separator))


def format_time_of_day(time: Column) -> Column:
    """Format the time of day as `HH:MM:SS`."""
    return regexp_extract(time.cast("string"), r"\d\d:\d\d:\d\d", 0)
