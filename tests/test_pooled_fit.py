"""Compare the pooled fit with MLlib's GBTRegressor, whose algorithm it follows, on synthetic data."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array, expr

from demandlake.forecasting import pooled_fit
from demandlake.forecasting.pooled_model import PooledModel
from demandlake.forecasting.settings import Boosting
from demandlake.operators.features import FEATURES
from tests.helpers import assert_same_rows

BOOSTING = Boosting(trees=4)


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(3000, numPartitions=2).selectExpr(
        "1L AS area_id",
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2025-01-01') AS ts",
        *(
            f"double(pmod(hash(id, {i}), {2 + i**3})) AS {name}"
            for i, name in enumerate(FEATURES)
        ),
    )
    demand = expr("lag_24h + 90 * hour * day_of_week + 30 * sin(lag_48h)")
    return features_df.withColumn("demand_mw", demand)


@pytest.fixture(scope="module")
def model(rows):
    return PooledModel.fit(rows, BOOSTING)


def test_matches_mllib_predictions_and_loads_mllib_models(spark, rows, model, folder):
    vectors_df = rows.withColumn("features", array_to_vector(array(*FEATURES)))
    mllib_model = GBTRegressor(
        labelCol="demand_mw",
        stepSize=0.06,
        maxIter=4,
        minInstancesPerNode=24,
        maxBins=255,
    ).fit(vectors_df)
    expected = list(
        map(
            tuple,
            mllib_model.transform(vectors_df).select("ts", "prediction").collect(),
        )
    )
    assert_same_rows(model.predict(rows, ["ts"]), expected)
    losses = mllib_model.evaluateEachIteration(vectors_df, "squared")
    assert model.mean_loss_by_size(rows, "squared") == pytest.approx(losses, rel=1e-9)
    mllib_model.save(folder)
    assert_same_rows(
        PooledModel.load(spark, folder, FEATURES).predict(rows, ["ts"]), expected
    )


def test_trees_are_identical_regardless_of_partitioning(rows, model, monkeypatch):
    monkeypatch.setattr(pooled_fit, "_MOST_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(pooled_fit, "_LINEAGE_TREES", 2)
    repartitioned_model = PooledModel.fit(rows.repartition(5), BOOSTING)
    assert all(map(np.array_equal, repartitioned_model.trees, model.trees))
