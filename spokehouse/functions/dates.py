"""Date and time expressions for timestamps without a time zone.

``date_trunc`` and ``timestamp_diff`` convert such timestamps through the session time zone,
which shifts values around DST transitions. These helpers are independent of that time zone. The
filters are plain column comparisons, so they are pushed down to the file scan.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, hour, lit, trunc, year

from spokehouse.functions.columns import ColumnOrName, as_column

TimestampLike = datetime | date | str


def timestamp_literal(value: TimestampLike) -> Column:
    """Build a timestamp literal. A date is interpreted as the start of that day."""
    return lit(str(value)).cast("timestamp_ntz")


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the day."""
    return date_of(timestamp).cast("timestamp_ntz")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the month."""
    return trunc(date_of(timestamp), "month").cast("timestamp_ntz")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return truncate_to_day(timestamp) + hour(timestamp) * lit(timedelta(hours=1))


def year_month_key(timestamp: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer such as 201806, or 0 for a null timestamp."""
    return coalesce(
        year(date_of(timestamp)) * 100 + F.month(date_of(timestamp)), lit(0)
    )


def intervals_between(
    start: ColumnOrName, end: ColumnOrName, interval: timedelta
) -> Column:
    """Return the number of whole intervals between two timestamps."""
    return call_function("div", as_column(end) - as_column(start), lit(interval))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return intervals_between(start, end, timedelta(microseconds=1))


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return intervals_between(timestamp_literal(date.min), timestamp, width)


def in_period(
    timestamp: ColumnOrName, start: TimestampLike, end: TimestampLike
) -> Column:
    """Return true from ``start`` (inclusive) to ``end`` (exclusive)."""
    timestamp = as_column(timestamp)
    return (timestamp >= timestamp_literal(start)) & (
        timestamp < timestamp_literal(end)
    )


def between_timestamps(
    timestamp: ColumnOrName, start: TimestampLike, end: TimestampLike
) -> Column:
    """Return true from ``start`` to ``end``, inclusive. An end date means 00:00 on that day."""
    return as_column(timestamp).between(
        timestamp_literal(start), timestamp_literal(end)
    )


def in_date_range(timestamp: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Return true from ``start_date`` to ``end_date``, including both days in full."""
    return in_period(timestamp, start_date, end_date + timedelta(days=1))


def next_month(day: date) -> date:
    """Return the first day of the following month."""
    return date(day.year + day.month // 12, day.month % 12 + 1, 1)


def in_month(timestamp: ColumnOrName, month: date) -> Column:
    """Return true where the timestamp is in the same calendar month as the given date."""
    return in_period(timestamp, month.replace(day=1), next_month(month))
