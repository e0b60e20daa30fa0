"""Model-agnostic forecast error metrics and empirical 90% prediction intervals.

*Scored* rows contain an area, an hour, the actual ``demand_mw`` and a ``predicted_demand_mw``. This
module evaluates the trained model, the operators' published forecasts and the weekly baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, percentile, sqrt, when

from demandlake.functions.clock import date_of
from demandlake.functions.metrics import error_metrics, percent_of
from demandlake.operators.marts import profile_slot
from demandlake.operators.splits import TEST, VALIDATION, in_split
from demandlake.operators.windows import AREA_KEY, AREA_HOUR_KEY

# Lower and upper residual quantiles of a 90% prediction interval.
INTERVAL_QUANTILES = (0.05, 0.95)

# Residuals within this tolerance of a bound count as covered, to allow for floating-point error.
_BOUND_TOLERANCE_MW = 1e-6


def residual() -> Column:
    """Return actual minus predicted demand, which is positive for an under-forecast."""
    return col("demand_mw") - col("predicted_demand_mw")


def compute_regression_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute each area's MAE, RMSE, MAPE, R-squared and ``scored_hours`` count."""
    return scored_df.groupBy(*AREA_KEY).agg(
        count("*").alias("scored_hours"),
        *error_metrics(col("demand_mw"), col("predicted_demand_mw")),
    )


def compare_with_baseline(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics for the predictions and ``baseline_demand_mw`` on the same hours."""
    actual = col("demand_mw")
    baseline_mae = col("baseline_mae_mw")
    metrics = scored_df.groupBy(*AREA_KEY).agg(
        count("*").alias("test_hours"),
        *error_metrics(actual, col("predicted_demand_mw")),
        *error_metrics(actual, col("baseline_demand_mw"), prefix="baseline_"),
    )
    return metrics.withColumn(
        "mae_improvement_percent",
        percent_of(baseline_mae - col("mae_mw"), baseline_mae),
    )


def compute_residual_bounds(validation_df: DataFrame) -> DataFrame:
    """Compute each area's exact 5% and 95% residual quantiles.

    The bounds need not be symmetric or contain 0. ``validation_df`` holds the scored rows of the
    validation period, so it has at most 24 rows per area and day.
    """
    quantiles = percentile(residual(), INTERVAL_QUANTILES)
    return validation_df.groupBy(*AREA_KEY).agg(
        count("*").alias("validation_hours"), *_bound_columns(quantiles)
    )


def calibrate_test_rows(scored_df: DataFrame) -> DataFrame:
    """Return the test rows with residual bounds from their area's validation rows, if any."""
    holdout_df = scored_df.where(in_split(VALIDATION, TEST))
    quantiles = percentile(when(in_split(VALIDATION), residual()), INTERVAL_QUANTILES)
    return (
        holdout_df.withColumn(
            "_quantiles", quantiles.over(Window.partitionBy(*AREA_KEY))
        )
        .where(in_split(TEST))
        .select(*scored_df.columns, *_bound_columns(col("_quantiles")))
    )


def prediction_interval_columns(prediction_col: str) -> list[Column]:
    """Return ``lower_90_mw`` and ``upper_90_mw``: the prediction plus the row's residual bounds."""
    return [
        (col(prediction_col) + col("lower_residual_mw")).alias("lower_90_mw"),
        (col(prediction_col) + col("upper_residual_mw")).alias("upper_90_mw"),
    ]


def build_evaluation_table(calibrated_df: DataFrame) -> DataFrame:
    """Return the actual, prediction, baseline, 90% bounds and absolute error for each hour."""
    return calibrated_df.select(
        *AREA_HOUR_KEY,
        "demand_mw",
        "predicted_demand_mw",
        "baseline_demand_mw",
        *prediction_interval_columns("predicted_demand_mw"),
        F.abs(residual()).alias("absolute_error_mw"),
    )


def compute_interval_coverage(calibrated_df: DataFrame) -> DataFrame:
    """Compute interval coverage and the test hours below and above it, for areas with bounds."""
    lower = col("lower_residual_mw")
    upper = col("upper_residual_mw")
    total_count = count("*")
    below_count = count_if(lower - residual() > _BOUND_TOLERANCE_MW)
    above_count = count_if(residual() - upper > _BOUND_TOLERANCE_MW)
    return (
        calibrated_df.where(lower.isNotNull())
        .groupBy(*AREA_KEY)
        .agg(
            total_count.alias("test_hours"),
            below_count.alias("below_hours"),
            above_count.alias("above_hours"),
            percent_of(total_count - below_count - above_count, total_count).alias(
                "coverage_percent"
            ),
            F.max(upper - lower).alias("interval_width_mw"),
        )
    )


def compute_error_profile(scored_df: DataFrame) -> DataFrame:
    """Compute each area's bias, MAE and maximum absolute error by day type and hour of day."""
    return scored_df.groupBy(*AREA_KEY, *profile_slot()).agg(
        count("*").alias("scored_hours"),
        avg(residual()).alias("bias_mw"),
        avg(F.abs(residual())).alias("mae_mw"),
        F.max(F.abs(residual())).alias("worst_error_mw"),
    )


def compute_daily_errors(scored_df: DataFrame) -> DataFrame:
    """Compute each area's MAE, RMSE and bias per date."""
    return scored_df.groupBy(*AREA_KEY, date_of("ts").alias("date")).agg(
        count("*").alias("scored_hours"),
        avg(F.abs(residual())).alias("mae_mw"),
        sqrt(avg(residual() * residual())).alias("rmse_mw"),
        avg(residual()).alias("bias_mw"),
    )


def _bound_columns(quantiles: Column) -> list[Column]:
    return [
        quantiles[0].alias("lower_residual_mw"),
        quantiles[1].alias("upper_residual_mw"),
    ]
