"""One boosted-tree model per area, all fitted in a single grouped pass.

Models are stored as DataFrame rows and are never collected or broadcast. Scoring cogroups each
area's model with its input rows, so it scales to any number of areas.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType

from demandlake.forecasting.settings import Boosting
from demandlake.forecasting.trees import (
    Ensemble,
    predict_ensemble,
    predict_with_swaps,
    fit_ensembles,
)
from demandlake.operators.features import FEATURES, with_calendar_features
from demandlake.operators.layout import estimate_num_partitions
from demandlake.sources.scratch import materialize

# Pickle by value so that executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

_ENSEMBLE_SCHEMA = (
    "area_id BIGINT, tree_count BIGINT, base DOUBLE, "
    "feature ARRAY<TINYINT>, threshold ARRAY<DOUBLE>, leaf_value ARRAY<DOUBLE>"
)
_NODE_ARRAYS = ("feature", "threshold", "leaf_value")

# An ensemble takes about 140 KB. Small row groups keep a scan from decoding thousands at once.
_ENSEMBLE_WRITE_OPTIONS = {"parquet.block.size": 4 << 20}

# Row counts are heavily skewed across areas; several tasks per core balance the load.
_TASKS_PER_CORE = 4

# Each task buffers complete areas up to about this many rows, to batch-fit those of similar size.
_ROWS_AT_ONCE = 200_000


@dataclass(frozen=True)
class AreaModels:
    """A DataFrame of fitted per-area ensembles and their ordered input features."""

    ensembles: DataFrame
    features: tuple[str, ...] = FEATURES

    kind = "per_area"

    @classmethod
    def fit(cls, rows: DataFrame, boosting: Boosting) -> AreaModels:
        """Fit ``demand_mw`` on the features independently for each area.

        Each model is trained on all of its area's rows, which is at most 8,784 per year.
        """
        return cls.fit_each(rows, [lit(True)], boosting)[0]

    @classmethod
    def fit_each(
        cls, rows: DataFrame, subsets: Sequence[Column], boosting: Boosting
    ) -> list[AreaModels]:
        """Fit separate models for each filter condition in ``subsets``, sharing one shuffle.

        Missing calendar features are derived after the shuffle to reduce the data shuffled.
        """
        subset_flags = {f"_in_{index}": subset for index, subset in enumerate(subsets)}
        flag_cols = list(subset_flags)

        def fit_areas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, datasets = [], []
            for area_table in _iter_area_tables(batches):
                for subset_id, train in enumerate(
                    area_table.filter(area_table[name]) for name in flag_cols
                ):
                    if train.num_rows:
                        keys.append((area_table["area_id"][0], subset_id))
                        datasets.append(
                            (
                                _to_feature_matrix(train, FEATURES),
                                train["demand_mw"].to_numpy(),
                            )
                        )
                if sum(len(demand) for _, demand in datasets) >= _ROWS_AT_ONCE:
                    yield from map(
                        _ensemble_to_batch, keys, fit_ensembles(datasets, boosting)
                    )
                    keys, datasets = [], []
            yield from map(_ensemble_to_batch, keys, fit_ensembles(datasets, boosting))

        train_df = rows.where(reduce(or_, subsets)).withColumns(subset_flags)
        feature_cols = [name for name in FEATURES if name in rows.columns]
        train_df = train_df.select(
            "area_id", "ts", "demand_mw", *feature_cols, *flag_cols
        )
        sorted_df = spread(
            train_df, "area_id", at_least=estimate_num_partitions(train_df)
        ).sortWithinPartitions("area_id")
        fitted_df = with_calendar_features(sorted_df).mapInArrow(
            fit_areas, f"{_ENSEMBLE_SCHEMA}, subset BIGINT"
        )
        ensembles_df = materialize(
            fitted_df, "ensembles", "subset", **_ENSEMBLE_WRITE_OPTIONS
        )
        return [
            cls(ensembles_df.where(col("subset") == i).drop("subset"))
            for i in range(len(flag_cols))
        ]

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``predicted_demand_mw`` for areas that have a model.

        The prediction is null if any feature is null. Each area's rows are scored as one group,
        which suits holdout periods and forecast horizons because both are bounded in size.
        """

        def score(ensemble: Ensemble, x: np.ndarray) -> pa.Array:
            return pa.array(predict_ensemble(ensemble, x), mask=np.isnan(x).any(axis=1))

        return self._score(rows, keep, self.features, score, DoubleType())

    def predict_swapped(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score each row once per feature, taking that feature's value from the ``donor`` struct.

        ``shuffled`` is the index of the swapped feature. Each row is sent to its task only once,
        and all of its variants are computed there.
        """
        donor_cols = {f"_donor_{name}": col("donor")[name] for name in self.features}

        def score(ensemble: Ensemble, x_with_donors: np.ndarray) -> pa.Array:
            x, donors = np.hsplit(x_with_donors, 2)
            null_counts = (
                np.isnan(x).sum(axis=1, keepdims=True) - np.isnan(x) + np.isnan(donors)
            )
            predictions = pa.array(
                predict_with_swaps(ensemble, x, donors).ravel(),
                mask=null_counts.ravel() > 0,
            )
            return pa.ListArray.from_arrays(
                np.arange(0, x.size + 1, x.shape[1], np.int32), predictions
            )

        paired_df = rows.withColumns(donor_cols)
        input_cols = [*self.features, *donor_cols]
        scored_df = self._score(
            paired_df, keep, input_cols, score, ArrayType(DoubleType())
        )
        variants = posexplode("predicted_demand_mw").alias(
            "shuffled", "predicted_demand_mw"
        )
        return scored_df.select(*keep, variants)

    def save(self, path: str) -> None:
        """Save the ensembles as Parquet, so that loading them cannot execute arbitrary code."""
        self.ensembles.write.options(**_ENSEMBLE_WRITE_OPTIONS).mode(
            "overwrite"
        ).parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str]
    ) -> AreaModels:
        return cls(spark.read.schema(_ENSEMBLE_SCHEMA).parquet(path), tuple(features))

    def _score(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        input_cols: Sequence[str],
        score_fn: Callable[[Ensemble, np.ndarray], pa.Array],
        data_type: DataType,
    ) -> DataFrame:
        keep_cols = list(keep)
        schema = StructType([rows.schema[name] for name in keep_cols])
        schema.add("predicted_demand_mw", data_type)

        def score_area(area_table: pa.Table, model_table: pa.Table) -> pa.Table:
            if not (area_table.num_rows and model_table.num_rows):
                return pa.table({})
            predictions = score_fn(
                _parse_ensemble(model_table), _to_feature_matrix(area_table, input_cols)
            )
            return area_table.select(keep_cols).append_column(
                "predicted_demand_mw", predictions
            )

        input_df = rows.select(*dict.fromkeys(["area_id", *keep_cols, *input_cols]))
        cogrouped = input_df.groupBy("area_id").cogroup(
            self.ensembles.groupBy("area_id")
        )
        return cogrouped.applyInArrow(score_area, schema)


def spread(rows: DataFrame, *keys: str, at_least: int = 1) -> DataFrame:
    """Repartition by ``keys`` for a step that costs far more per byte than AQE assumes."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        at_least,
        shuffle_partitions,
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *keys)


def _iter_area_tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per area, ordered by ``ts``. The batches must be sorted by area."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["area_id"]).run_ends.to_pylist()]
        )
    )
    for _, area_batches in groupby(runs, lambda run: run["area_id"][0].as_py()):
        yield pa.Table.from_batches(area_batches).sort_by("ts")


def _ensemble_to_batch(
    key: tuple[pa.Scalar, int], ensemble: Ensemble
) -> pa.RecordBatch:
    area_id, subset_id = key
    return pa.record_batch(
        {
            "area_id": pa.repeat(area_id, 1),
            "tree_count": [len(ensemble.leaf_value)],
            "base": [ensemble.base],
            "feature": [ensemble.feature.astype(np.int8).ravel()],
            "threshold": [ensemble.threshold.ravel()],
            "leaf_value": [ensemble.leaf_value.ravel()],
            "subset": [subset_id],
        }
    )


def _to_feature_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in features], dtype=float).T


def _parse_ensemble(model_table: pa.Table) -> Ensemble:
    if model_table.num_rows != 1:
        raise ValueError(
            f"Area {model_table['area_id'][0]} has {model_table.num_rows} models; train it again"
        )
    num_trees = model_table["tree_count"][0].as_py()
    arrays = (
        model_table[name][0].values.to_numpy().reshape(num_trees, -1)
        for name in _NODE_ARRAYS
    )
    return Ensemble(model_table["base"][0].as_py(), *arrays)
