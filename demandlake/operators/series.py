"""Deduplicate repeated and revised records into time series with one row per area and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from demandlake.functions.clock import HOURS_PER_DAY, date_of, add_hours
from demandlake.operators.windows import AREA_HOUR_KEY, deduplicate_by_precedence

READING_PRECEDENCE = ("ingested_at", "reading_id")
FORECAST_PRECEDENCE = ("issued_at", "run_id")


def hourly_series(readings: DataFrame) -> DataFrame:
    """Return the latest reading per area and hour, ignoring readings with null demand."""
    return deduplicate_by_precedence(
        _fill_missing_values(readings, "demand_mw"), READING_PRECEDENCE
    )


def hourly_predictions(forecasts: DataFrame) -> DataFrame:
    """Return the latest published prediction per area and hour, ignoring null predictions."""
    return deduplicate_by_precedence(
        _fill_missing_values(forecasts, "predicted_mw"), FORECAST_PRECEDENCE
    )


def aggregate_system_series(series: DataFrame) -> DataFrame:
    """Sum demand across all areas per hour; ``area_count`` is the number of reporting areas."""
    return series.groupBy("ts").agg(
        F.sum("demand_mw").alias("demand_mw"), count("*").alias("area_count")
    )


def generate_future_hours(series: DataFrame, horizon: int = HOURS_PER_DAY) -> DataFrame:
    """Return ``area_id`` and ``ts`` of the ``horizon`` hours after each area's last observation."""
    return (
        series.groupBy("area_id")
        .agg(F.max("ts").alias("last_ts"))
        .withColumn("step", explode(sequence(lit(1), lit(horizon))))
        .select("area_id", add_hours("last_ts", col("step")).alias("ts"))
    )


def summarize_reported_days(series: DataFrame) -> DataFrame:
    """Return ``last_ts`` and an ``hour_bits`` bitmask of reported hours for each area and date.

    Duplicates affect neither aggregate, so Catalyst computes them directly from the readings and
    skips the hour-level shuffle in ``hourly_series``.
    """
    return series.groupBy("area_id", date_of("ts").alias("date")).agg(
        bit_or(expr("shiftleft(1, hour(ts))")).alias("hour_bits"),
        F.max("ts").alias("last_ts"),
    )


def filter_recent_readings(readings: DataFrame, lookback_hours: int) -> DataFrame:
    """Keep readings from the first date of each area's last ``lookback_hours`` series rows onward.

    One start date per area is broadcast, so the caller must ensure the number of areas is small
    enough for a broadcast join.
    """
    hour_count = bit_count("hour_bits")
    date_desc_window = Window.partitionBy("area_id").orderBy(desc("date"))
    start_dates = (
        summarize_reported_days(_fill_missing_values(readings, "demand_mw"))
        .withColumn(
            "hours_after", F.sum(hour_count).over(date_desc_window) - hour_count
        )
        .where(col("hours_after") < lookback_hours)
        .groupBy("area_id")
        .agg(F.min("date").alias("_start"))
    )
    joined_df = readings.join(broadcast(start_dates), "area_id")
    return joined_df.where(date_of("ts") >= col("_start")).select(*readings.columns)


def decode_hour_bits(hour_bits: Column) -> Column:
    """Decode an hour bitmask into a sorted array of hours of the day."""
    all_hours = lit(list(range(HOURS_PER_DAY)))
    return F.filter(all_hours, lambda hour: bit_get(hour_bits, hour) == 1)


def _fill_missing_values(df: DataFrame, measure_col: str) -> DataFrame:
    # Drop rows with a null key or measure. Spark infers not-null filters on join keys; applying
    # them here keeps all plan branches identical below the deduplication, so they reuse a shuffle.
    for col_name in (*AREA_HOUR_KEY, measure_col):
        df = df.where(col(col_name).isNotNull())
    return df
