"""Date and time expressions that do not depend on the session's time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

ONE_DAY = timedelta(days=1)

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    epoch_hours = floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * _SECONDS_PER_HOUR)


def date_literal(day: date) -> Column:
    """Create a date literal. Unlike ``lit``, this supports placeholder years below 1000."""
    return lit(day.isoformat()).cast("date")


def in_date_range(
    start_date: date | None, end_date: date | None, column: str = "date"
) -> Column:
    """Check whether the column is in the inclusive date range. None leaves that side unbounded."""
    condition = lit(True)
    if start_date is not None:
        condition &= col(column) >= date_literal(start_date)
    if end_date is not None:
        condition &= col(column) <= date_literal(end_date)
    return condition


def in_dates(dates: Iterable[date], column: str = "date") -> Column:
    """Check whether the column matches any of the given dates."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)
