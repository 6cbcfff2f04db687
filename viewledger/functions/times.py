"""Date arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, trunc

_EPOCH = date(1970, 1, 1)


def shift_month(day: date, months: int) -> date:
    """Add `months` months to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def months_spanned(start: date, end: date) -> list[date]:
    """Return the first day of each month spanned by `start` through `end`, in ascending order."""
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [shift_month(start, offset) for offset in range(num_months)]


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal; plain `lit` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def start_of_month(column: str) -> Column:
    """Truncate a timestamp to the first day of its month, as a date."""
    return trunc(col(column).cast("date"), "month")


def month_index(column: str) -> Column:
    """Return a month index in which consecutive months differ by one, even across years."""
    return F.year(column) * 12 + F.month(column)


def within_days(column: str, start: date, end: date) -> Column:
    """Return whether a timestamp's date is between `start` and `end`, inclusive."""
    if end < start:
        raise ValueError(f"the end date {end} is before the start date {start}")
    return (col(column) >= start_of_day(start)) & (
        col(column) < start_of_day(end + timedelta(days=1))
    )


def within_trailing_months(column: str, as_of: date, months: int) -> Column:
    """Return whether a timestamp is in the `months` complete months before the month of `as_of`."""
    last_day = shift_month(as_of, 0) - timedelta(days=1)
    return within_days(column, shift_month(as_of, -months), last_day)


def since_epoch(column: str) -> Column:
    """Return the interval from the Unix epoch to a timestamp."""
    return col(column) - start_of_day(_EPOCH)


def interval_seconds(interval: Column) -> Column:
    """Convert an interval to seconds as an exact decimal."""
    return interval.cast("decimal(18,6)")


def time_bucket_index(column: str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `duration` containing a timestamp."""
    return floor(
        interval_seconds(since_epoch(column)) / int(duration.total_seconds())
    ).cast("bigint")
