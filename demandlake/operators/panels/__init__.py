"""SQL queries for the five dashboard panels.

Each panel is one Spark SQL statement in this package. ``get_panel_sql`` renders it against a
catalog table for use in a BI tool; the other functions run the same statement on DataFrames.

The queries round half away from zero. Computed values are first shifted 1e-9 away from zero, so
that floating-point error just below a midpoint does not make rounding vary between runs.
"""

from __future__ import annotations

from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame

# The Gold table that each panel reads.
PANEL_SOURCES = {
    "kpi_strip": "gold_daily",
    "daily_trend": "gold_daily",
    "load_shape": "gold_hourly_profile",
    "outlook": "gold_forecast",
    "highest_hours": "gold_peak_hours",
}


def get_panel_sql(panel: str, table: str) -> str:
    """Render a panel's SQL for ``table``. ``kpi_strip`` has one parameter marker, ``:as_of``."""
    return _read_sql_template(panel).format(source=table)


def kpi_strip(daily_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute mean demand, peak, load factor and energy from 90 days before ``as_of`` onward.

    ``as_of`` defaults to the latest date across all areas; pass ``date.today()`` to use the
    current date.
    """
    return daily_df.sparkSession.sql(
        _read_sql_template("kpi_strip"), args={"as_of": as_of}, source=daily_df
    )


def daily_trend(daily_df: DataFrame) -> DataFrame:
    """Return the rounded daily mean, peak and load factor, ordered by date."""
    return _run_panel_query("daily_trend", daily_df)


def load_shape(profile: DataFrame) -> DataFrame:
    """Return the weekday and weekend load shapes, rounded to whole MW."""
    return _run_panel_query("load_shape", profile)


def outlook(forecast: DataFrame) -> DataFrame:
    """Return the forecast and its bounds, rounded to whole MW and ordered by time."""
    return _run_panel_query("outlook", forecast)


def highest_hours(peaks: DataFrame) -> DataFrame:
    """Return each area's top 20 peak hours, ranked by demand rounded to whole MW."""
    return _run_panel_query("highest_hours", peaks)


def _run_panel_query(panel: str, source_df: DataFrame) -> DataFrame:
    return source_df.sparkSession.sql(_read_sql_template(panel), source=source_df)


def _read_sql_template(panel: str) -> str:
    return files(__name__).joinpath(f"{panel}.sql").read_text(encoding="utf-8")
