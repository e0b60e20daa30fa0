"""Test data movement in fitting and scoring, and that shared computation preserves results."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, when

from demandlake.forecasting import area_models
from demandlake.forecasting.area_models import AreaModels
from demandlake.forecasting.importance import permutation_importance
from demandlake.forecasting.settings import Boosting
from demandlake.forecasting.training import TrainingRun
from demandlake.operators.features import FEATURES, HISTORY_FEATURES
from demandlake.operators.splits import TEST, TRAIN, VALIDATION, Holdout, in_split
from tests.helpers import (
    assert_same_rows,
    frame,
    make_hourly_rows,
    collect_sorted_rows,
    make_seasonal_demand,
)

BOOSTING = Boosting(trees=8)
HOLDOUT = Holdout(validation_days=5, test_days=5)


@pytest.fixture(scope="module")
def series(spark):
    """Return hourly demand for three areas, each spanning several Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 250)
    rows_per_area = [
        make_hourly_rows(make_seasonal_demand(720 + 240 * area, seed=area), area=area)
        for area in (1, 2, 3)
    ]
    return frame(session, [row for area_rows in rows_per_area for row in area_rows])


@pytest.fixture(scope="module")
def training(series):
    return TrainingRun(series, BOOSTING, HOLDOUT)


@pytest.fixture
def dealt(monkeypatch):
    """Return a list that records each DataFrame shuffled for model fitting."""
    shuffled_dfs = []
    original_spread = area_models.spread

    def spy_spread(*args, **kwargs):
        shuffled_dfs.append(original_spread(*args, **kwargs))
        return shuffled_dfs[-1]

    monkeypatch.setattr(area_models, "spread", spy_spread)
    return shuffled_dfs


def test_fits_sharing_a_task_match_separate_fits(training, monkeypatch):
    subsets = [
        in_split(TRAIN),
        lit(False),
        in_split(TRAIN, VALIDATION) & (col("area_id") > 1),
    ]
    expected = [
        collect_sorted_rows(AreaModels.fit(training.rows.where(s), BOOSTING).ensembles)
        for s in subsets
    ]
    monkeypatch.setattr(area_models, "spread", lambda df, *_, **__: df.repartition(1))
    monkeypatch.setattr(area_models, "_ROWS_AT_ONCE", 2000)
    batched_models = AreaModels.fit_each(training.rows, subsets, BOOSTING)
    assert [
        collect_sorted_rows(model.ensembles) for model in batched_models
    ] == expected
    assert list(map(len, expected)) == [3, 0, 2]


def test_training_run_shares_one_shuffle_between_both_fits(series, training, dealt):
    run = TrainingRun(series, BOOSTING, HOLDOUT)
    assert run.evaluation().count() == 3 * 24 * HOLDOUT.test_days
    assert len(dealt) == 1
    assert collect_sorted_rows(run.validation_scores) == collect_sorted_rows(
        training.validation_scores
    )
    assert collect_sorted_rows(run.test_scores) == collect_sorted_rows(
        training.test_scores
    )


def test_training_run_does_not_shuffle_calendar_features(series, training, dealt):
    model = TrainingRun(series, BOOSTING, HOLDOUT).model
    assert (
        tuple(name for name in dealt[0].columns if name in FEATURES) == HISTORY_FEATURES
    )
    reference_model = AreaModels.fit(
        training.rows.where(in_split(TRAIN, VALIDATION)), BOOSTING
    )
    assert collect_sorted_rows(model.ensembles) == collect_sorted_rows(
        reference_model.ensembles
    )


def test_importance_does_not_duplicate_feature_rows_per_permutation(
    training, monkeypatch
):
    lag_with_nulls = when(col("hour") != 7, col("lag_48h"))
    test_df = training.rows.where(in_split(TEST)).withColumn("lag_48h", lag_with_nulls)
    generic_model = SimpleNamespace(
        features=training.model.features, predict=training.model.predict
    )
    scored_row_counts = []

    def spy_predict(_, df, keep):
        scored_row_counts.append(df.count())
        return generic_model.predict(df, keep)

    monkeypatch.setattr(AreaModels, "predict", spy_predict)
    importance = permutation_importance(training.model, test_df, seed=42)
    assert_same_rows(
        importance, permutation_importance(generic_model, test_df, seed=42)
    )
    assert scored_row_counts == [test_df.count()]
