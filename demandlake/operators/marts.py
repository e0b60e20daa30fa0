"""Gold marts aggregated from an hourly series, and comparisons derived from them.

Partial days and months are treated like complete ones, missing values are not imputed, and ties
are broken by the earliest hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    col,
    desc,
    first,
    max_by,
    percentile,
    percentile_approx,
    row_number,
    struct,
    substring,
    try_divide,
    when,
)

from demandlake.functions.clock import date_of, day_type, month_start
from demandlake.functions.labels import format_year_month
from demandlake.functions.metrics import percent_of
from demandlake.operators.series import aggregate_system_series
from demandlake.operators.windows import top_n_per_area

PEAK_HOURS = 25
PROFILE_QUANTILE = 0.9
MWH_PER_GWH = 1000


def daily_demand(series: DataFrame) -> DataFrame:
    """Compute each area's daily mean, peak, minimum, energy, peak hour and load factor."""
    return series.groupBy("area_id", date_of("ts").alias("date")).agg(*_daily_kpis())


def monthly_demand(series: DataFrame) -> DataFrame:
    """Compute each area's mean hourly demand, peak and energy per calendar month (``yyyy-MM``)."""
    monthly_df = series.groupBy("area_id", month_start("ts").alias("month")).agg(
        avg("demand_mw").alias("average_demand_mw"),
        F.max("demand_mw").alias("peak_demand_mw"),
        _total_energy(),
    )
    return monthly_df.withColumn("month", format_year_month("month"))


def hourly_profile(series: DataFrame, exact: bool = True) -> DataFrame:
    """Compute each area's mean and 90th percentile demand by day type and hour of day.

    The exact percentile interpolates and holds a group's values in memory, at most 262 per year
    of history. The approximate percentile returns an observed value from a fixed-size sketch.
    """
    group_keys = ["area_id", "day_type", "hour_of_day"]
    hourly_df = series.select("area_id", *profile_slot(), "demand_mw")
    if exact:
        # Shuffle raw rows: partial exact percentiles keep every value and cost more to shuffle.
        hourly_df = hourly_df.repartition(*group_keys)
    percentile_fn = percentile if exact else percentile_approx
    return hourly_df.groupBy(*group_keys).agg(
        avg("demand_mw").alias("average_demand_mw"),
        percentile_fn("demand_mw", PROFILE_QUANTILE).alias("p90_demand_mw"),
    )


def profile_slot() -> list[Column]:
    """Return ``day_type`` and ``hour_of_day``, which map ``ts`` to one of 48 profile buckets."""
    return [day_type("ts").alias("day_type"), F.hour("ts").alias("hour_of_day")]


def get_top_demand_rows(series: DataFrame, count: int = PEAK_HOURS) -> DataFrame:
    """Return each area's top ``count`` rows by demand, with all columns and a ``position`` rank."""
    return top_n_per_area(series, count, *peak_demand_order())


def peak_demand_order() -> list[Column]:
    """Return the sort order for peak hours: highest demand first, then earliest timestamp."""
    return [desc("demand_mw"), asc("ts")]


def top_peak_hours(series: DataFrame, count: int = PEAK_HOURS) -> DataFrame:
    """Return each area's ranked peak hours with their demand and market demand."""
    return get_top_demand_rows(series, count).select(
        "area_id", "ts", "position", "demand_mw", "market_demand_mw"
    )


def system_daily_demand(series: DataFrame) -> DataFrame:
    """Compute system-wide daily KPIs, with the min and max number of areas reporting per hour."""
    return (
        aggregate_system_series(series)
        .groupBy(date_of("ts").alias("date"))
        .agg(
            *_daily_kpis(),
            F.min("area_count").alias("fewest_areas"),
            F.max("area_count").alias("most_areas"),
        )
    )


def system_peak_contributions(series: DataFrame, count: int = PEAK_HOURS) -> DataFrame:
    """Compute each area's share of demand in system peak hours, and its ratio to its own peak."""
    sort_order = [desc("system_demand_mw"), asc("ts")]
    # The limit bounds both the unpartitioned window and the broadcast to ``count`` rows.
    system_peaks = (
        aggregate_system_series(series)
        .select("ts", col("demand_mw").alias("system_demand_mw"))
        .orderBy(*sort_order)
        .limit(count)
        .withColumn("position", row_number().over(Window.orderBy(*sort_order)))
    )
    area_peaks = series.groupBy("area_id").agg(F.max("demand_mw").alias("own_peak_mw"))
    return (
        series.join(broadcast(system_peaks), "ts")
        .join(area_peaks, "area_id")
        .select(
            "ts",
            "area_id",
            "position",
            "system_demand_mw",
            "demand_mw",
            percent_of(col("demand_mw"), col("system_demand_mw")).alias(
                "share_percent"
            ),
            try_divide("demand_mw", "own_peak_mw").alias("own_peak_ratio"),
        )
    )


def year_over_year(monthly_df: DataFrame) -> DataFrame:
    """Compare each month's mean and peak demand with the same month of the prior year."""
    prior_year_window = (
        Window.partitionBy("area_id", substring("month", 6, 2))
        .orderBy(substring("month", 1, 4).cast("int"))
        .rangeBetween(-1, -1)
    )

    def pct_change(measure: str) -> Column:
        prior = col(f"prior_{measure}_mw")
        return percent_of(col(f"{measure}_demand_mw") - prior, prior)

    return monthly_df.select(
        "area_id",
        "month",
        "average_demand_mw",
        "peak_demand_mw",
        first("average_demand_mw").over(prior_year_window).alias("prior_average_mw"),
        first("peak_demand_mw").over(prior_year_window).alias("prior_peak_mw"),
    ).withColumns(
        {
            "average_change_percent": pct_change("average"),
            "peak_change_percent": pct_change("peak"),
        }
    )


def peak_hour_frequency(daily_df: DataFrame) -> DataFrame:
    """Count how often the daily peak occurs in each hour, separately for weekdays and weekends."""
    counts = daily_df.groupBy(
        "area_id", day_type("date").alias("day_type"), "hour_of_day"
    ).agg(
        F.count("*").alias("peak_days"), avg("peak_demand_mw").alias("average_peak_mw")
    )
    total_days = F.sum("peak_days").over(Window.partitionBy("area_id", "day_type"))
    return counts.withColumn("share_percent", percent_of(col("peak_days"), total_days))


def weekend_shape_gap(series: DataFrame) -> DataFrame:
    """Compare weekday and weekend mean demand by hour of day; the gap is weekday minus weekend."""

    def avg_demand(day_label: str) -> Column:
        return avg(when(day_type("ts") == day_label, col("demand_mw")))

    return (
        series.groupBy("area_id", F.hour("ts").alias("hour_of_day"))
        .agg(
            avg_demand("Weekday").alias("weekday_mw"),
            avg_demand("Weekend").alias("weekend_mw"),
        )
        .withColumn("gap_mw", col("weekday_mw") - col("weekend_mw"))
        .withColumn("gap_percent", percent_of(col("gap_mw"), col("weekday_mw")))
    )


def _daily_kpis() -> list[Column]:
    mean = avg("demand_mw")
    peak = F.max("demand_mw")
    hour = F.hour("ts")
    return [
        mean.alias("average_demand_mw"),
        peak.alias("peak_demand_mw"),
        F.min("demand_mw").alias("minimum_demand_mw"),
        _total_energy(),
        max_by(hour, struct("demand_mw", -hour)).alias("hour_of_day"),
        try_divide(mean, peak).alias("load_factor"),
    ]


def _total_energy() -> Column:
    """Return total energy in GWh. Each row covers one hour, so summing MW gives MWh."""
    return (F.sum("demand_mw") / MWH_PER_GWH).alias("total_energy_gwh")
