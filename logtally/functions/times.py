"""Date and timestamp arithmetic in UTC.

All functions operate on epoch microseconds, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from logtally.functions.numbers import floor_div, floor_to

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH_WEEKDAY = 3  # 1970-01-01 was a Thursday, and Monday is day 0.


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the microseconds elapsed from `start_ts` to `end_ts`."""
    return unix_micros(end_ts) - unix_micros(start_ts)


def time_bucket_index(ts: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket that contains a timestamp."""
    return floor_div(unix_micros(ts), to_micros(bucket_size))


def time_bucket_start(ts: Column | str, bucket_size: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned time bucket."""
    return timestamp_micros(floor_to(unix_micros(ts), to_micros(bucket_size)))


def add_interval(
    ts: Column | str, interval: timedelta, count: Column | int = 1
) -> Column:
    """Add `count` intervals to a timestamp."""
    return timestamp_micros(
        unix_micros(ts) + lit(to_micros(interval)).cast("long") * count
    )


def epoch_day_to_timestamp(epoch_day: int) -> Column:
    """Convert days since 1970-01-01 to a timestamp at midnight UTC."""
    return timestamp_micros(lit(epoch_day * to_micros(DAY)))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(time_bucket_index(ts, HOUR), lit(24)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Return the UTC day of week, from 0 (Monday) to 6 (Sunday)."""
    return pmod(time_bucket_index(ts, DAY) + _EPOCH_WEEKDAY, lit(7)).cast("int")


def utc_week_start(ts: Column | str) -> Column:
    """Return the date of the Monday that starts a timestamp's UTC week."""
    return date_sub(utc_date(ts), utc_weekday(ts))
