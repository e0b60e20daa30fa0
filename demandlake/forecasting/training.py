"""Training pipeline: fit on train, calibrate on validation, refit on both, evaluate on test.

Test rows are never used for training or calibration, even for the production forecast model.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from demandlake.forecasting.forecaster import Forecaster, Model, fit_models
from demandlake.forecasting.importance import permutation_importance
from demandlake.forecasting.settings import Boosting
from demandlake.functions.metrics import METRIC_NAMES
from demandlake.operators import scoring
from demandlake.operators.features import (
    CALENDAR_FEATURES,
    DAY,
    build_day_ahead_features,
    with_calendar_features,
)
from demandlake.operators.splits import (
    SPLITS,
    TEST,
    TRAIN,
    VALIDATION,
    Holdout,
    NotEnoughHistory,
    in_split,
    label_splits,
    build_split_calendar,
)
from demandlake.operators.windows import AREA_HOUR_KEY
from demandlake.sources.scratch import materialize

_SPLIT_STAT_COLUMNS = [
    f"{split}_{stat}" for stat in ("rows", "end") for split in SPLITS
]
_FIRST_FIT = (TRAIN,)
_FINAL_FIT = (TRAIN, VALIDATION)


def score_with_baseline(model: Model, features_df: DataFrame) -> DataFrame:
    """Return the actual, baseline and predicted demand for each feature row."""
    features_df = features_df.withColumn("baseline_demand_mw", col("lag_168h"))
    return model.predict(
        features_df, [*AREA_HOUR_KEY, "demand_mw", "baseline_demand_mw"]
    )


@dataclass(frozen=True, eq=False)
class TrainingRun:
    """A single training run on a demand time series.

    Stages are evaluated lazily and materialized in the shared directory, so a job computes only the
    stages it needs, once each. Areas without enough history for all three splits are excluded.
    """

    series: DataFrame
    boosting: Boosting = Boosting()
    holdout: Holdout = Holdout()
    _models: dict[tuple[str, ...], Model] = field(
        default_factory=dict, init=False, repr=False
    )

    @cached_property
    def calendar(self) -> DataFrame:
        """The split calendar for all areas, including those with insufficient history."""
        return materialize(build_split_calendar(self.series, self.holdout), "calendar")

    @cached_property
    def rows(self) -> DataFrame:
        """Hourly demand, ``split`` label and features for the eligible areas."""
        return with_calendar_features(self._stored_rows)

    @cached_property
    def _stored_rows(self) -> DataFrame:
        demand_df = self.series.select(*AREA_HOUR_KEY, "demand_mw")
        labelled_df = label_splits(demand_df, self.calendar, self.holdout)
        return materialize(
            build_day_ahead_features(labelled_df).drop(*CALENDAR_FEATURES), "model-rows"
        )

    @cached_property
    def validation_scores(self) -> DataFrame:
        """The validation rows, scored by the model fitted on the train split only."""
        (model,) = self._fitted(_FIRST_FIT)
        return score_with_baseline(model, self.rows.where(in_split(VALIDATION)))

    @cached_property
    def model(self) -> Model:
        """The final model, refitted on the train and validation rows."""
        return self._fitted(_FINAL_FIT)[0]

    @cached_property
    def test_scores(self) -> DataFrame:
        """The test rows, scored by the final model."""
        scored_df = score_with_baseline(self.model, self.rows.where(in_split(TEST)))
        return materialize(scored_df, "test-scores")

    @cached_property
    def forecaster(self) -> Forecaster:
        """The final model, with interval bounds from the train-only model's validation errors."""
        self.fit_both()
        bounds_df = materialize(
            scoring.compute_residual_bounds(self.validation_scores), "bounds"
        )
        return Forecaster(self.model, bounds_df)

    def fit_both(self) -> None:
        """Materialize the feature rows, then fit the train-only and final models together."""
        self._fitted(_FIRST_FIT, _FINAL_FIT)

    def trained_series(self) -> DataFrame:
        """Return the demand series of the eligible areas without cleaning the input again."""
        return self.rows.select(*AREA_HOUR_KEY, "demand_mw")

    def forecast(self, horizon: int = DAY) -> DataFrame:
        """Forecast the hours after each area's last observation, with a 90% prediction interval."""
        return self.forecaster.forecast(self.trained_series(), horizon)

    def require_history(self) -> None:
        """Raise ``NotEnoughHistory`` unless at least one area can be trained."""
        if self.calendar.where("enough_history").isEmpty():
            raise NotEnoughHistory

    def evaluation(self) -> DataFrame:
        """Return the actual, prediction, baseline, bounds and error for each test hour."""
        bounds_df = self.forecaster.bounds
        return scoring.build_evaluation_table(
            self.test_scores.join(bounds_df, "area_id")
        )

    def metrics(self) -> DataFrame:
        """Return model and baseline test errors per area, with each split's row count and end."""
        comparison_df = scoring.compare_with_baseline(self.test_scores).drop(
            "test_hours"
        )
        return comparison_df.join(
            self.calendar.select("area_id", *_SPLIT_STAT_COLUMNS), "area_id"
        )

    def nested_metrics(self) -> DataFrame:
        """Return ``metrics`` as one record per area, with model and baseline errors in structs."""
        baseline_cols = [col(f"baseline_{name}").alias(name) for name in METRIC_NAMES]
        return self.metrics().select(
            "area_id",
            struct(*METRIC_NAMES).alias("model"),
            struct(*baseline_cols).alias("seasonal_naive_baseline"),
            "mae_improvement_percent",
            *_SPLIT_STAT_COLUMNS,
            lit("5% to 95% quantiles of validation residuals").alias(
                "prediction_interval"
            ),
        )

    def importance(self) -> DataFrame:
        """Compute the final model's permutation feature importance on the test split."""
        test_df = self.rows.where(in_split(TEST))
        return permutation_importance(self.model, test_df, self.boosting.seed)

    def _fitted(self, *split_sets: tuple[str, ...]) -> list[Model]:
        """Return one model per set of splits, fitting any uncached models together."""
        if uncached := [splits for splits in split_sets if splits not in self._models]:
            split_filters = [in_split(*splits) for splits in uncached]
            models = fit_models(self._stored_rows, split_filters, self.boosting)
            self._models.update(zip(uncached, models))
        return [self._models[splits] for splits in split_sets]
