"""Ratios and forecast error aggregates. Undefined results are null, never NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, sqrt, try_divide, var_pop, when

METRIC_NAMES = ("mae_mw", "rmse_mw", "mape_percent", "r2")


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0."""
    return try_divide(100 * numerator, denominator)


def error_metrics(actual: Column, predicted: Column, prefix: str = "") -> list[Column]:
    """Return the aggregates in ``METRIC_NAMES``, with ``prefix`` prepended to each column name.

    MAPE is null if any actual is 0. Constant actuals have zero variance, so their R-squared is
    defined as 1 for perfect predictions and 0 otherwise.
    """
    error = actual - predicted
    mse = avg(error * error)
    mape = when(bool_and(actual != 0), 100 * avg(F.abs(try_divide(error, actual))))
    r2 = when(
        F.min(actual) == F.max(actual), bool_and(error == 0).cast("double")
    ).otherwise(1 - try_divide(mse, var_pop(actual)))
    metrics = (avg(F.abs(error)), sqrt(mse), mape, r2)
    return [metric.alias(prefix + name) for name, metric in zip(METRIC_NAMES, metrics)]
