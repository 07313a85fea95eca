"""UTC date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    to_json,
    try_add,
    try_multiply,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Timestamp formats used by notebooks. The first puts the day before the month, so it is for
# display only; the second is the format that the custom metrics table accepts.
DAY_FIRST_FORMAT = "yyyy-dd-MM HH:mm:ss.SSSSSS"
SLASH_FORMAT = "MM/dd/yyyy, HH:mm:ss"


def time_bucket_index(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the epoch."""
    return floor(unix_seconds(ts) / bucket_seconds)


def slot_start(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the time bucket containing the timestamp."""
    return timestamp_seconds(time_bucket_index(ts, bucket_seconds) * bucket_seconds)


def utc_hour(ts: Column | str) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    return slot_start(ts, HOUR)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(time_bucket_index(ts, HOUR), 24)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in seconds, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in seconds, rounded down."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def plus_millis(ts: Column | str, millis: Column | str) -> Column:
    """Add milliseconds to the timestamp, returning null on overflow."""
    return timestamp_micros(try_add(unix_micros(ts), try_multiply(millis, lit(1_000))))


def format_utc(ts: Column, pattern: str) -> Column:
    """Format the timestamp in UTC. Uses `to_json` because `date_format` takes no time zone."""
    formatted = to_json(array(ts), {"timeZone": "UTC", "timestampFormat": pattern})
    return when(ts.isNotNull(), btrim(formatted, lit('["]')))
