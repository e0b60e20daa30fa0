"""Demand aggregates by day, month and hour of day, per area and system-wide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlake.operators import marts
from demandlake.queries import inputs


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, peak, minimum, energy, peak hour and load factor per area and day."""
    return marts.daily_demand(inputs.load_demand(spark, data_dir))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean demand, peak demand and energy per area and month."""
    return marts.monthly_demand(inputs.load_demand(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's typical and exact p90 hourly demand for weekdays and weekends."""
    return marts.hourly_profile(inputs.load_demand(spark, data_dir))


def hourly_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``hourly_profile`` with an approximate p90, as stored in the catalog tables."""
    return marts.hourly_profile(inputs.load_demand(spark, data_dir), exact=False)


def top_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's top 25 hours by demand."""
    return marts.top_peak_hours(inputs.series(spark, data_dir))


def system_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs for total demand across all areas."""
    return marts.system_daily_demand(inputs.load_demand(spark, data_dir))


def system_peak_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's contribution to the top 25 hours by system demand."""
    return marts.system_peak_contributions(inputs.load_demand(spark, data_dir))


def year_over_year_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in each area's monthly mean and peak demand."""
    return marts.year_over_year(monthly_demand(spark, data_dir))


def peak_hour_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each area's daily peaks by hour of day."""
    return marts.peak_hour_frequency(daily_demand(spark, data_dir))


def weekend_shape_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop from weekday to weekend demand per area and hour of day."""
    return marts.weekend_shape_gap(inputs.load_demand(spark, data_dir))
