"""Test the training workflow on small seasonal series. Tests of its mechanics use small models."""

import json
import subprocess
import sys
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col
from demandlake.forecasting.area_models import AreaModels
from demandlake.forecasting.forecaster import Forecaster, forecast_recursively
from demandlake.forecasting.importance import (
    permutation_importance,
    build_permuted_rows,
)
from demandlake.forecasting.settings import Boosting
from demandlake.forecasting.training import TrainingRun
from demandlake.operators.features import FEATURES, build_future_features
from demandlake.operators.splits import Holdout, NotEnoughHistory
from demandlake.plans.gold import write_training_results
from demandlake.sources import outputs
from tests.helpers import (
    frame,
    make_hourly_rows,
    collect_sorted_rows,
    make_seasonal_demand,
)

HOLDOUT = Holdout(validation_days=10, test_days=10)
PER_AREA_BOOSTING = Boosting(trees=60)
POOLED_BOOSTING = Boosting(trees=4, pooled=True)
SERIES_HOURS = 80 * 24
TEST_HOURS = HOLDOUT.test_days * 24
AREA_1_SERIES = make_hourly_rows(make_seasonal_demand(SERIES_HOURS, seed=1), area=1)
AREA_2_SERIES = make_hourly_rows(
    make_seasonal_demand(SERIES_HOURS, level=1200, seed=2), area=2
)
SHORT_SERIES = make_hourly_rows(make_seasonal_demand(300), area=3)


@pytest.fixture(scope="module")
def series(spark):
    return frame(spark, AREA_1_SERIES + AREA_2_SERIES + SHORT_SERIES)


@pytest.fixture(scope="module")
def per_area(series):
    return TrainingRun(series, PER_AREA_BOOSTING, HOLDOUT)


@pytest.fixture(scope="module")
def pooled(series):
    return TrainingRun(series, POOLED_BOOSTING, HOLDOUT)


@pytest.fixture(params=["per_area", "pooled"])
def training(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("is_pooled", [False, True])
def test_full_size_model_beats_baseline_on_test_split(series, is_pooled):
    training = TrainingRun(series, Boosting(pooled=is_pooled), HOLDOUT)
    metrics = collect_sorted_rows(
        training.metrics(), "area_id", "test_rows", "mae_improvement_percent"
    )
    assert [row[:2] for row in metrics] == [(1, TEST_HOURS), (2, TEST_HOURS)]
    assert all(improvement > 0 for *_, improvement in metrics)


def test_save_load_round_trip_preserves_forecasts(spark, training, series, folder):
    training.forecaster.save(folder)
    loaded = Forecaster.load(spark, folder)
    forecast = collect_sorted_rows(training.forecaster.forecast(series))
    assert loaded.model.features == FEATURES
    assert collect_sorted_rows(loaded.forecast(series)) == forecast
    assert Counter(area for area, *_ in forecast) == {1: 24, 2: 24}
    with pytest.raises(ValueError, match="cannot replace"):
        loaded.save(f"{folder}/")


def test_null_feature_value_yields_null_forecast(training, series):
    scored_df = training.forecaster.score(build_future_features(series, horizon=25))
    assert [
        row[1] is None
        for row in collect_sorted_rows(scored_df, "ts", "forecast_demand_mw")
    ] == ([False] * 48 + [True] * 2)


def test_save_overwrites_and_failed_save_cannot_be_loaded(
    spark, per_area, pooled, folder
):
    pooled.forecaster.save(folder)
    per_area.forecaster.save(folder)
    assert Forecaster.load(spark, folder).model.kind == "per_area"
    invalid_forecaster = replace(
        per_area.forecaster, bounds=per_area.forecaster.bounds.select("area_id")
    )
    with pytest.raises(Exception, match="lower_residual_mw"):
        invalid_forecaster.save(folder)
    with pytest.raises(FileNotFoundError):
        Forecaster.load(spark, folder)


def test_forecaster_rejects_invalid_horizon_and_missing_features(per_area, series):
    with pytest.raises(ValueError, match="not 25"):
        per_area.forecaster.forecast(series, horizon=25)
    with pytest.raises(ValueError, match="lacks the features month, lag_48h"):
        per_area.forecaster.score(
            build_future_features(series).drop("lag_48h", "month")
        )


def test_area_model_has_no_leakage_from_test_split_or_other_areas(spark, per_area):
    altered_test_rows = [
        (*row[:2], -row[2], None) for row in AREA_1_SERIES[-TEST_HOURS:]
    ]
    single_area_df = frame(
        spark, (AREA_1_SERIES[:-TEST_HOURS] + altered_test_rows)[::-1]
    ).repartition(3)
    retrained = TrainingRun(single_area_df, PER_AREA_BOOSTING, HOLDOUT).forecaster
    original = per_area.forecaster
    assert (
        collect_sorted_rows(retrained.model.ensembles)
        == collect_sorted_rows(original.model.ensembles)[:1]
    )
    assert (
        collect_sorted_rows(retrained.bounds)
        == collect_sorted_rows(original.bounds)[:1]
    )


def test_large_area_fits_single_model_on_all_rows(spark):
    train_df = spark.range(600_000).selectExpr(
        "1L AS area_id",
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '1950-01-01') AS ts",
        "IF(id % 24 > 17, 900D, 100D) + IF(id % 1000 = 0, 50, 0) AS demand_mw",
        "id % 24 AS hour",
        "IF(id % 1000 = 0, 1, 0) AS is_weekend",
        *(f"0 AS {name}" for name in FEATURES if name not in ("hour", "is_weekend")),
    )
    model = AreaModels.fit(
        train_df, Boosting(trees=1, depth=2, learning_rate=1, l2_penalty=1e-9)
    )
    (ensemble,) = model.ensembles.collect()
    splits = [
        (FEATURES[i], threshold)
        for i, threshold in zip(ensemble.feature, ensemble.threshold)
    ]
    assert ensemble.base == pytest.approx(300.05)
    assert splits[:2] == [("hour", 17.5), ("is_weekend", 0.5)]
    assert [
        ensemble.base + value for value in ensemble.leaf_value[:2]
    ] == pytest.approx([100, 150])


def test_training_fails_if_no_area_has_enough_history(spark, folder):
    with pytest.raises(NotEnoughHistory):
        write_training_results(TrainingRun(frame(spark, SHORT_SERIES)), folder)
    assert collect_sorted_rows(outputs.SHORT_HISTORY.read(spark, folder)) == [
        (3, 191, 0, 0, 109)
    ]


def test_recursive_forecast_starts_from_day_ahead_forecast(training, series):
    recursive_df = forecast_recursively(
        training.model, training.trained_series(), days=2
    )
    columns = ("area_id", "ts", "forecast_demand_mw")
    day_ahead_rows = collect_sorted_rows(training.forecaster.forecast(series), *columns)
    assert (
        collect_sorted_rows(recursive_df.where("step = 1"), *columns) == day_ahead_rows
    )
    second_step_lags = collect_sorted_rows(
        recursive_df.where("step = 2"), "area_id", "ts", "lag_24h"
    )
    assert [row[2] for row in second_step_lags] == [row[2] for row in day_ahead_rows]


class MarketDemandStubModel:
    """Stub model whose error under any feature permutation is easy to compute."""

    features = ("market_demand_mw", "ignored")

    def predict(self, df, keep):
        return df.select(
            *keep, (col("market_demand_mw") - 100).alias("predicted_demand_mw")
        )


@pytest.fixture
def small_test_rows(spark):
    df = frame(
        spark,
        make_hourly_rows(range(50))
        + make_hourly_rows(range(500, 530), area=2)
        + make_hourly_rows([7], area=3),
    )
    return df.withColumn("ignored", -col("demand_mw"))


def test_each_permutation_reorders_one_feature_within_its_area(small_test_rows):
    def permute(df, seed):
        return build_permuted_rows(df, MarketDemandStubModel.features, seed, shuffles=2)

    permuted_df = permute(small_test_rows, 42)
    first_df, second_df = (
        permuted_df.where(f"shuffled = 0 AND shuffle = {n}") for n in (1, 2)
    )
    market_cols = ("area_id", "market_demand_mw")
    other_cols = ("area_id", "ts", "demand_mw", "ignored")
    assert collect_sorted_rows(first_df, *market_cols) == collect_sorted_rows(
        small_test_rows, *market_cols
    )
    assert collect_sorted_rows(first_df, *other_cols) == collect_sorted_rows(
        small_test_rows, *other_cols
    )
    assert collect_sorted_rows(first_df, "ts", *market_cols) != collect_sorted_rows(
        second_df, "ts", *market_cols
    )
    assert collect_sorted_rows(
        permute(small_test_rows.repartition(7), 42)
    ) == collect_sorted_rows(permuted_df)
    assert collect_sorted_rows(permute(small_test_rows, 43)) != collect_sorted_rows(
        permuted_df
    )


def test_permutation_importance_is_mean_mae_increase(small_test_rows):
    model = MarketDemandStubModel()
    importance = collect_sorted_rows(
        permutation_importance(model, small_test_rows, seed=42, rows=40)
    )
    last_40_df = small_test_rows.where("area_id = 1 AND demand_mw >= 10")
    permuted_rows = (
        build_permuted_rows(last_40_df, model.features, 42, 4)
        .where("shuffled = 0")
        .collect()
    )
    mae_increase = (
        sum(abs(row.demand_mw + 100 - row.market_demand_mw) for row in permuted_rows)
        / 160
    )
    assert importance[0] == (1, "ignored", 40, 0)
    assert importance[1] == (1, "market_demand_mw", 40, pytest.approx(mae_increase))
    assert importance[4:] == [(3, "ignored", 1, 0), (3, "market_demand_mw", 1, 0)]
