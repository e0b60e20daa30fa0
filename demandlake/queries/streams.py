"""Streaming queries. Each runs a job over a replay of its input and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlake.forecasting.training import TrainingRun
from demandlake.operators.series import hourly_series
from demandlake.queries.inputs import DEFAULT_INGEST_CUTOFF, split_by_ingest_time
from demandlake.sources.scratch import create_scratch_folder, working_scope
from demandlake.sources.tables import HOURLY_READINGS
from demandlake.streaming import jobs
from demandlake.streaming.replay import replay


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze by parsing reports as they land and appending each exactly once."""
    return replay(spark, data_dir, jobs.BRONZE, create_scratch_folder(spark, "bronze"))


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of Bronze rows into Silver."""
    return replay(spark, data_dir, jobs.SILVER, create_scratch_folder(spark, "silver"))


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily KPI mart, correcting past days as revisions arrive."""
    return replay(
        spark, data_dir, jobs.DAILY_DEMAND, create_scratch_folder(spark, "daily")
    ).drop("load_no")


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the raw feed's data quality report. Late rows fill previously reported gaps."""
    return replay(
        spark, data_dir, jobs.QUALITY, create_scratch_folder(spark, "quality")
    )


def stream_top_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each area's top 25 peak hours, retracting peaks that a revision lowers."""
    return replay(
        spark, data_dir, jobs.PEAK_HOURS, create_scratch_folder(spark, "peaks")
    )


def stream_future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the history features for each area's next 24 hours whenever it has new readings."""
    return replay(
        spark,
        data_dir,
        jobs.FUTURE_FEATURES,
        create_scratch_folder(spark, "future-features"),
    )


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the operators' daily forecast errors from streams of forecasts and actuals."""
    return replay(
        spark, data_dir, jobs.FORECAST_ERRORS, create_scratch_folder(spark, "errors")
    )


def stream_forecast_scoring(
    spark: SparkSession, data_dir: str, trained_at: str = DEFAULT_INGEST_CUTOFF
) -> DataFrame:
    """Train and save a forecaster once, then update its forecasts as readings arrive."""
    history_df, _ = split_by_ingest_time(
        HOURLY_READINGS.read(spark, data_dir), trained_at
    )
    model_path = create_scratch_folder(spark, "forecaster")
    with working_scope():
        TrainingRun(hourly_series(history_df.drop("market_demand_mw"))).forecaster.save(
            model_path
        )
    return replay(
        spark,
        data_dir,
        jobs.create_live_forecast_job(model_path),
        create_scratch_folder(spark, "forecast"),
    )
