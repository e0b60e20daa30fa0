"""Seasonal-naive forecast, which predicts the demand from 168 rows (normally one week) earlier.

It is the benchmark for all other forecasts and a fallback that needs no trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, every, isnotnull, size

from demandlake.operators import scoring
from demandlake.operators.features import build_future_features
from demandlake.operators.splits import (
    SPLITS,
    TEST,
    VALIDATION,
    Holdout,
    select_holdout_tail,
    in_split,
)
from demandlake.operators.windows import AREA_KEY, AREA_HOUR_KEY


def seasonal_naive_metrics(
    series: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Compute the baseline's test-set metrics for each area with enough history to train a model."""
    num_splits = size(collect_set("split").over(Window.partitionBy(*AREA_KEY)))
    test_df = (
        _score_holdout(series, holdout)
        .withColumn("enough_history", num_splits == len(SPLITS))
        .where(col("enough_history") & in_split(TEST))
    )
    return scoring.compute_regression_metrics(test_df).withColumnRenamed(
        "scored_hours", "test_rows"
    )


def seasonal_naive_forecast(
    series: DataFrame, holdout: Holdout = Holdout()
) -> DataFrame:
    """Forecast the next 24 hours for areas with a week of rows. Intervals need validation rows."""
    forecast_df = (
        build_future_features(series)
        .withColumn(
            "has_week", every(isnotnull("lag_168h")).over(Window.partitionBy(*AREA_KEY))
        )
        .where("has_week")
        .select(*AREA_HOUR_KEY, col("lag_168h").alias("forecast_demand_mw"))
    )
    bounds_df = scoring.compute_residual_bounds(
        _score_holdout(series, holdout).where(in_split(VALIDATION))
    )
    return forecast_df.join(bounds_df, "area_id", "left").select(
        *forecast_df.columns, *scoring.prediction_interval_columns("forecast_demand_mw")
    )


def _score_holdout(series: DataFrame, holdout: Holdout) -> DataFrame:
    post_warmup_df = select_holdout_tail(series, holdout).where("past_warmup")
    return post_warmup_df.withColumnRenamed("baseline_demand_mw", "predicted_demand_mw")
