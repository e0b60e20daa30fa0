"""Shared input loaders for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandlake.functions.clock import timestamp_ntz_lit
from demandlake.operators.series import hourly_predictions, hourly_series
from demandlake.sources.tables import HOURLY_READINGS, OPERATOR_FORECASTS

# Incremental queries treat rows ingested before this time as loaded, and the rest as a new batch.
DEFAULT_INGEST_CUTOFF = "2026-06-09 00:00:00"


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current demand and market demand for each area and hour."""
    return hourly_series(HOURLY_READINGS.read(spark, data_dir)).select(
        "area_id", "ts", "demand_mw", "market_demand_mw"
    )


def load_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``series`` without market demand, pruning that column from the scan and shuffle."""
    readings = HOURLY_READINGS.read(spark, data_dir).drop("market_demand_mw")
    return hourly_series(readings).select("area_id", "ts", "demand_mw")


def load_demand_and_predictions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load demand and the current operator prediction for each area and hour."""
    return load_demand(spark, data_dir), hourly_predictions(
        OPERATOR_FORECASTS.read(spark, data_dir)
    )


def split_by_ingest_time(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those ingested before ``cutoff`` and those ingested at or after it."""
    is_before_cutoff = col("ingested_at") < timestamp_ntz_lit(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)
