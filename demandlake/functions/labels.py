"""String formatting for timestamps and quantities. Output is in English regardless of locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat,
    date_format,
    day,
    format_number,
    format_string,
    hour,
    lit,
    make_date,
    minute,
    month,
    replace,
    substring,
    when,
    year,
)

from demandlake.functions.clock import column, date_of


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``2026-01-05T17:00:00``."""
    return replace(column(ts).cast("string"), lit(" "), lit("T"))


def format_year_month(ts: Column | str) -> Column:
    """Format a timestamp or date as ``2026-01``."""
    return substring(date_of(ts).cast("string"), 1, len("yyyy-MM"))


def format_month_year(ts: Column | str) -> Column:
    """Format a timestamp or date as ``Jan 2026``."""
    return format_string("%s %04d", _month_name(ts, "MMM"), year(ts))


def format_date(ts: Column | str, month_pattern: str = "MMM") -> Column:
    """Format a date as ``Jan 05, 2026``, or ``January 05, 2026`` with month pattern ``MMMM``."""
    return format_string(
        "%s %02d, %04d", _month_name(ts, month_pattern), day(ts), year(ts)
    )


def format_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``Jan 05, 2026 17:00``."""
    return format_string("%s %02d:%02d", format_date(ts), hour(ts), minute(ts))


def format_quantity(value: Column | str, decimals: int, unit: str) -> Column:
    """Format a number with thousands separators and a unit, e.g. ``12,346 MW``.

    Uses half-even rounding. Negative values that round to zero, such as -0.3, keep their sign.
    """
    sign = when(column(value) < 0, "-").otherwise("")
    return concat(
        sign, format_number(bround(F.abs(value), decimals), decimals), lit(unit)
    )


def _month_name(ts: Column | str, pattern: str) -> Column:
    # Use a fixed year and day: formatting uses the session time zone, and some zones skip dates.
    return date_format(make_date(lit(2000), month(ts), lit(15)), pattern)
