"""Queries for model features and chronological train, validation and test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlake.operators import features, splits
from demandlake.operators.series import aggregate_system_series
from demandlake.plans.gold import write_short_history_report
from demandlake.queries import inputs
from demandlake.sources.scratch import materialize, create_scratch_folder


def day_ahead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand with the 14 features that are available one day in advance."""
    return features.build_day_ahead_features(inputs.load_demand(spark, data_dir))


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based history features, which are null at gaps that misalign row-based lags."""
    return features.with_time_based_history(inputs.load_demand(spark, data_dir))


def system_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute history features for total system demand, one long series with no partition key."""
    return features.with_row_based_history(
        aggregate_system_series(inputs.load_demand(spark, data_dir)), keys=()
    )


def future_features(
    spark: SparkSession, data_dir: str, horizon: int = features.DAY
) -> DataFrame:
    """Build model features for the ``horizon`` hours after each area's last observation."""
    return features.build_future_features(inputs.load_demand(spark, data_dir), horizon)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and end of each area's three splits, and whether the area can be forecast."""
    return splits.split_summary(
        splits.build_split_calendar(inputs.load_demand(spark, data_dir))
    )


def chronological_split(
    spark: SparkSession, data_dir: str, validation_days: int = 60, test_days: int = 60
) -> DataFrame:
    """Label model-ready hours as train, validation or test, and report areas with short history."""
    demand = inputs.load_demand(spark, data_dir)
    holdout = splits.Holdout(validation_days, test_days)
    calendar = materialize(splits.build_split_calendar(demand, holdout), "calendar")
    write_short_history_report(calendar, create_scratch_folder(spark, "split"))
    return splits.label_splits(demand, calendar, holdout).dropna(subset="split")
