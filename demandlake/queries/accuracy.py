"""Accuracy queries for the seasonal naive baseline and the operators' published forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlake.operators import baseline, published, scoring, sketches
from demandlake.queries import inputs


def seasonal_naive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the weekly seasonal naive baseline over each area's last 60 days."""
    return baseline.seasonal_naive_metrics(inputs.load_demand(spark, data_dir))


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 24 hours as last week's demand, with a 90% interval. Requires no model."""
    return baseline.seasonal_naive_forecast(inputs.load_demand(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and R-squared per area over all operator predictions."""
    return scoring.compute_regression_metrics(_load_scored_hours(spark, data_dir))


def error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operator forecast error and bias by hour of day, for weekdays and weekends."""
    return scoring.compute_error_profile(_load_scored_hours(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare operator forecasts with the weekly baseline over each area's last 60 days."""
    return published.compute_baseline_comparison(
        *inputs.load_demand_and_predictions(spark, data_dir)
    )


def residual_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounds that cover 90% of each area's residuals in its validation period."""
    return published.calibrate_residual_bounds(
        *inputs.load_demand_and_predictions(spark, data_dir)
    )


def residual_bounds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pooled relative 90% bounds by hour of day, for areas with no forecast history."""
    return sketches.compute_pooled_relative_bounds(_load_scored_hours(spark, data_dir))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 60 days' hourly predictions with actual, baseline, 90% bounds and error."""
    return scoring.build_evaluation_table(_load_calibrated_test_rows(spark, data_dir))


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical coverage of the 90% prediction intervals over the test period."""
    return scoring.compute_interval_coverage(
        _load_calibrated_test_rows(spark, data_dir)
    )


def _load_scored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return published.scored_hours(*inputs.load_demand_and_predictions(spark, data_dir))


def _load_calibrated_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout = published.build_scored_holdout(
        *inputs.load_demand_and_predictions(spark, data_dir)
    )
    return scoring.calibrate_test_rows(holdout)
