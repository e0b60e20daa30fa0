"""Join forecasts published by grid operators to actual demand, then score and calibrate them.

``series`` comes from ``hourly_series`` and ``predictions`` from ``hourly_predictions``. Both are
already partitioned by area and hour, so joining them needs no additional shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from demandlake.operators import scoring
from demandlake.operators.series import generate_future_hours
from demandlake.operators.splits import (
    TEST,
    VALIDATION,
    Holdout,
    select_holdout_rows,
    select_holdout_tail,
    in_split,
)
from demandlake.operators.windows import AREA_HOUR_KEY


def scored_hours(series: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the hours that have both actual and predicted demand."""
    return _join_predictions(series, predictions, "inner")


def build_scored_holdout(
    series: DataFrame, predictions: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Return the scored validation and test hours, with ``split`` and the weekly baseline."""
    tail_df = select_holdout_tail(
        _join_predictions(series, predictions, "left"), holdout
    )
    return tail_df.where(
        in_split(VALIDATION, TEST) & col("predicted_demand_mw").isNotNull()
    )


def compute_baseline_comparison(
    series: DataFrame, predictions: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Compare predictions with the weekly baseline on the test hours that have both."""
    is_comparable = in_split(TEST) & col("baseline_demand_mw").isNotNull()
    scored_df = build_scored_holdout(series, predictions, holdout)
    return scoring.compare_with_baseline(scored_df.where(is_comparable))


def calibrate_residual_bounds(
    series: DataFrame, predictions: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Compute each area's 90% residual bounds from its validation-period predictions."""
    holdout_df = select_holdout_rows(
        _join_predictions(series, predictions, "left"), holdout
    )
    is_scored_validation = in_split(VALIDATION) & col("predicted_demand_mw").isNotNull()
    return scoring.compute_residual_bounds(holdout_df.where(is_scored_validation))


def get_upcoming_forecast(series: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the predictions for the 24 hours after each area's last observation."""
    upcoming_df = predictions.join(
        generate_future_hours(series), list(AREA_HOUR_KEY), "left_semi"
    )
    return upcoming_df.select(
        *AREA_HOUR_KEY, col("predicted_mw").alias("forecast_demand_mw")
    )


def build_calibrated_forecast(
    series: DataFrame, predictions: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Add 90% bounds to ``get_upcoming_forecast``; they are null without calibration data."""
    upcoming_df = get_upcoming_forecast(series, predictions)
    return upcoming_df.join(
        calibrate_residual_bounds(series, predictions, holdout), "area_id", "left"
    ).select(
        *upcoming_df.columns, *scoring.prediction_interval_columns("forecast_demand_mw")
    )


def _join_predictions(series: DataFrame, predictions: DataFrame, how: str) -> DataFrame:
    predicted_df = predictions.select(
        *AREA_HOUR_KEY, col("predicted_mw").alias("predicted_demand_mw")
    )
    return series.select(*AREA_HOUR_KEY, "demand_mw").join(
        predicted_df, list(AREA_HOUR_KEY), how
    )
