"""Calendar arithmetic on dates and timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofmonth,
    floor,
    lit,
    month,
    next_day,
    trunc,
    weekday,
    weekofyear,
    year,
)


def is_weekend(day: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(day) >= 5).cast("int")


# Calendar features by name. Weekdays start at Monday = 0. The year is the calendar year, not the
# ISO week-numbering year, so 2024-12-30 is week 1 of 2024.
CALENDAR_FIELDS = {
    "weekday": weekday,
    "is_weekend": is_weekend,
    "day_of_month": dayofmonth,
    "month": month,
    "year": year,
    "iso_week": weekofyear,
}


def timestamp_to_date(timestamp_col: str) -> Column:
    """Cast a timezone-naive timestamp column to a date."""
    return col(timestamp_col).cast("date")


def week_ending(day: Column | str) -> Column:
    """Return the last day of the week containing ``day``. Weeks run from Tuesday through Monday."""
    return next_day(date_sub(day, 1), "MON")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing ``day``."""
    return trunc(day, "month")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two timezone-naive timestamps, rounded down."""
    return floor((end - start).cast("decimal(18, 6)")).cast("long")
