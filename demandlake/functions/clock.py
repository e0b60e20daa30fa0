"""Date and time arithmetic on timezone-naive timestamps, where every day has 24 hours.

``date_trunc``, ``date_format`` and ``timestamp_diff`` first convert a ``timestamp_ntz`` to the
session time zone, which shifts times in a daylight saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hour,
    lit,
    month,
    timestamp_add,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

HOURS_PER_DAY = 24
SATURDAY = 5


def column(value: Column | str) -> Column:
    """Return a ``Column`` given a column or a column name."""
    return col(value) if isinstance(value, str) else value


def timestamp_ntz_lit(value: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would create a timezone-aware timestamp."""
    return lit(str(value)).cast("timestamp_ntz")


def date_of(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return column(ts).cast("date")


def month_start(ts: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(date_of(ts), "month")


def year_month(ts: Column | str) -> Column:
    """Return the year and month of a timestamp or date as an integer, e.g. 202601."""
    return year(ts) * 100 + month(ts)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Add a whole number of hours to a timestamp. Dates are treated as midnight."""
    return timestamp_add("HOUR", lit(hours), column(ts).cast("timestamp_ntz"))


def epoch_hours(ts: Column | str) -> Column:
    """Return the whole hours since 1970-01-01 00:00 as a ``bigint``."""
    return unix_date(date_of(ts)).cast("long") * HOURS_PER_DAY + hour(ts)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of hours from ``start`` to ``end``."""
    return epoch_hours(end) - epoch_hours(start)


def day_of_week(ts: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(date_of(ts))


def is_weekend(ts: Column | str) -> Column:
    """Return true for Saturday and Sunday."""
    return day_of_week(ts) >= SATURDAY


def day_type(ts: Column | str) -> Column:
    """Classify a timestamp as ``Weekend`` or ``Weekday``, ignoring holidays."""
    return when(is_weekend(ts), "Weekend").otherwise("Weekday")
