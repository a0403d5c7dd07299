"""Date and time expressions for timezone-naive (``timestamp_ntz``) columns.

Point-of-sale timestamps have no time zone. ``date_trunc``, ``timestamp_diff`` and
``unix_timestamp`` would convert them through the session time zone and shift them around daylight
saving transitions; these expressions don't.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_add,
    date_sub,
    datediff,
    explode,
    hour,
    lit,
    localtimestamp,
    make_dt_interval,
    month,
    sequence,
    to_date,
    transform,
    trunc,
    weekday,
    year,
)


def clock(as_of: datetime | None = None) -> Column:
    """Return ``as_of`` as a ``timestamp_ntz``, defaulting to the time the query is evaluated."""
    if as_of is None:
        return localtimestamp()
    return lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return date_sub(to_date(timestamp), weekday(to_date(timestamp)))


def day_start(timestamp: Column | str) -> Column:
    return to_date(timestamp).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    return day_start(timestamp) + make_dt_interval(lit(0), hour(timestamp))


def whole_seconds(interval: Column) -> Column:
    """Return the interval's length in seconds, truncated toward zero."""
    return interval.cast("bigint")


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return call_function("div", timestamp - clock(datetime.min), lit(bucket_size))


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def explode_date_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or none if either is null."""
    offsets = sequence(lit(0), datediff(end, start))
    return explode(transform(offsets, lambda days: date_add(start, days)))


def explode_month_range(start: Column | str, end: Column | str) -> Column:
    """Generate one row for the first day of each month from ``start`` to ``end`` inclusive."""
    offsets = sequence(lit(0), month_diff(start, end))
    return explode(
        transform(offsets, lambda months: add_months(month_start(start), months))
    )
