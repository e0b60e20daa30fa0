"""Dashboard queries computed directly from the input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.functions.clock import date_of
from demandlake.operators import dashboard, panels, published
from demandlake.operators.marts import daily_demand
from demandlake.queries import inputs, marts


def kpi_strip(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return four rounded KPIs per area, starting 90 days before ``as_of`` (default: latest date)."""
    # Resolve the date eagerly: predicate pushdown requires a value that is known at planning time.
    as_of = (
        as_of
        or inputs.load_demand(spark, data_dir).agg(date_of(F.max("ts"))).first()[0]
    )
    return panels.kpi_strip(marts.daily_demand(spark, data_dir), as_of)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted daily trend of rounded mean demand, peak demand and load factor."""
    return panels.daily_trend(marts.daily_demand(spark, data_dir))


def load_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted weekday and weekend load shapes in whole MW."""
    return panels.load_shape(marts.hourly_profile(spark, data_dir))


def highest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's top 20 hours by demand, in whole MW."""
    return panels.highest_hours(marts.top_peak_hours(spark, data_dir))


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 24 hours of operator forecasts with calibrated 90% bounds, in whole MW."""
    forecast = published.build_calibrated_forecast(
        *inputs.load_demand_and_predictions(spark, data_dir)
    )
    return panels.outlook(forecast)


def forecast_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and demand of each area's operator-forecast peak in the next 24 hours."""
    forecast = published.get_upcoming_forecast(
        *inputs.load_demand_and_predictions(spark, data_dir)
    )
    return dashboard.forecast_peak(forecast)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's four headline KPIs, using operator forecasts for the forecast metrics."""
    demand, predictions = inputs.load_demand_and_predictions(spark, data_dir)
    return dashboard.headline_kpis(
        published.compute_baseline_comparison(demand, predictions),
        published.get_upcoming_forecast(demand, predictions),
        daily_demand(demand),
    )


def evaluation_window(spark: SparkSession, data_dir: str, days: int = 14) -> DataFrame:
    """Return actual and predicted demand for each area's last 7, 14, 30 or 60 scored days."""
    scored = published.scored_hours(
        *inputs.load_demand_and_predictions(spark, data_dir)
    )
    return dashboard.evaluation_window(scored, days)


def recent_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's load factor over its last 30 reported days."""
    return dashboard.recent_load_factor(marts.daily_demand(spark, data_dir))


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily chart data: mean and peak demand for each area's last 365 reported days."""
    return dashboard.latest_days(marts.daily_demand(spark, data_dir))


def latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly chart data: energy and mean demand for each area's last 18 reported months."""
    return dashboard.latest_months(marts.monthly_demand(spark, data_dir))


def peak_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's top ten hours by demand, formatted for display."""
    return dashboard.peak_table(marts.top_peak_hours(spark, data_dir))
