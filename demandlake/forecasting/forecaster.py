"""Fit, save, load and forecast with a model and its calibrated residual bounds."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandlake.concurrency import run_concurrently
from demandlake.forecasting.area_models import AreaModels
from demandlake.forecasting.pooled_model import PooledModel
from demandlake.forecasting.settings import Boosting
from demandlake.operators.features import (
    DAY,
    build_future_features,
    get_history_tail,
    with_calendar_features,
)
from demandlake.operators.scoring import prediction_interval_columns
from demandlake.operators.windows import AREA_HOUR_KEY
from demandlake.sources import paths
from demandlake.sources.outputs import OutputTable
from demandlake.sources.scratch import materialize

Model = AreaModels | PooledModel

_MODEL_TYPES = {model.kind: model for model in (AreaModels, PooledModel)}
_BOUNDS_OUTPUT = OutputTable(
    "residual_bounds",
    "parquet",
    "area_id BIGINT, lower_residual_mw DOUBLE, upper_residual_mw DOUBLE",
)


def fit_model(rows: DataFrame, boosting: Boosting = Boosting()) -> Model:
    """Fit ``demand_mw`` on the features of ``rows``: per area, or pooled if so configured."""
    return (PooledModel if boosting.pooled else AreaModels).fit(rows, boosting)


def fit_models(
    rows: DataFrame, subsets: Sequence[Column], boosting: Boosting
) -> list[Model]:
    """Fit one model per filter condition in ``subsets``, concurrently.

    Calendar features are derived if ``rows`` does not include them.
    """
    if not boosting.pooled:
        return AreaModels.fit_each(rows, subsets, boosting)
    features_df = with_calendar_features(rows)
    fit_actions = [
        partial(fit_model, features_df.where(subset), boosting) for subset in subsets
    ]
    return run_concurrently(rows.sparkSession, *fit_actions)


def validate_horizon(horizon: int) -> None:
    """Require a horizon of 1 to 24 hours. Longer ones need features from unobserved demand."""
    if not 1 <= horizon <= DAY:
        raise ValueError(f"The horizon must be from 1 to {DAY} hours, not {horizon}")


@dataclass(frozen=True)
class Forecaster:
    """A trained model and the residual bounds for each area it can forecast."""

    model: Model
    bounds: DataFrame
    loaded_from: str | None = None

    def forecast(self, series: DataFrame, horizon: int = DAY) -> DataFrame:
        """Forecast hourly demand with a 90% interval, after each known area's last observation."""
        validate_horizon(horizon)
        return self.score(build_future_features(series, horizon))

    def score(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Forecast from precomputed features, passing the ``keep`` columns through."""
        missing_features = [
            name for name in self.model.features if name not in rows.columns
        ]
        if missing_features:
            raise ValueError(
                f"The input lacks the features {', '.join(missing_features)}"
            )
        keep_cols = [*AREA_HOUR_KEY, *keep]
        return (
            self.model.predict(rows, keep_cols)
            .withColumnRenamed("predicted_demand_mw", "forecast_demand_mw")
            .join(self.bounds, "area_id")
            .select(
                *keep_cols,
                "forecast_demand_mw",
                *prediction_interval_columns("forecast_demand_mw"),
            )
        )

    def save(self, folder: str) -> None:
        """Save the model, feature list and bounds to ``folder``, overwriting any previous save.

        The metadata file is truncated first and written last, so a partial save cannot be loaded.
        """
        spark = self.bounds.sparkSession
        if paths.absolute(spark, folder) == self.loaded_from:
            raise ValueError(
                f"This forecaster reads from {folder} and cannot replace it"
            )
        metadata = {"kind": self.model.kind, "features": self.model.features}
        paths.write_text(spark, _metadata_path(folder))
        self.model.save(f"{folder}/model")
        _BOUNDS_OUTPUT.write(self.bounds, folder)
        paths.write_text(spark, _metadata_path(folder), json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forecaster:
        """Load the forecaster that ``save`` wrote to ``folder``."""
        path = _metadata_path(folder)
        metadata_json = (
            paths.read_text(spark, path) if paths.exists(spark, path) else ""
        )
        if not metadata_json:
            raise FileNotFoundError(f"{folder} holds no completely saved forecaster")
        metadata = json.loads(metadata_json)
        model_type = _MODEL_TYPES[metadata["kind"]]
        model = model_type.load(spark, f"{folder}/model", metadata["features"])
        return cls(
            model, _BOUNDS_OUTPUT.read(spark, folder), paths.absolute(spark, folder)
        )


def forecast_recursively(model: Model, series: DataFrame, days: int = 7) -> DataFrame:
    """Forecast several days by feeding each 24-hour ``step`` back in as history.

    No prediction intervals are returned, because the bounds are only calibrated one day ahead.
    """
    history_df = materialize(
        get_history_tail(series.select(*AREA_HOUR_KEY, "demand_mw")), "tail"
    )
    lag_cols = ("lag_24h", "lag_168h")
    forecasts = []
    for step in range(1, days + 1):
        forecast_df = model.predict(
            build_future_features(history_df), [*AREA_HOUR_KEY, *lag_cols]
        ).select(
            *AREA_HOUR_KEY,
            lit(step).alias("step"),
            *lag_cols,
            col("predicted_demand_mw").alias("forecast_demand_mw"),
        )
        forecasts.append(materialize(forecast_df, "forecast-day"))
        feedback_df = forecasts[-1].select(
            *AREA_HOUR_KEY, col("forecast_demand_mw").alias("demand_mw")
        )
        history_df = history_df.unionByName(feedback_df)
    return reduce(DataFrame.unionByName, forecasts)


def _metadata_path(folder: str) -> str:
    return f"{folder}/forecaster.json"
