"""One boosted-tree model for all areas, fitted with distributed training."""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from demandlake.forecasting.pooled_fit import fit_pooled
from demandlake.forecasting.settings import Boosting
from demandlake.forecasting.trees import Ensemble, predict_ensemble, iter_tree_outputs
from demandlake.operators.features import FEATURES
from demandlake.sources import paths

# Pickle by value so that executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

_LOSSES = {"squared": np.square, "absolute": np.abs}


@dataclass(frozen=True)
class PooledModel:
    """A fitted ensemble and its ordered input features."""

    trees: Ensemble
    features: tuple[str, ...] = FEATURES

    kind = "pooled"

    @classmethod
    def fit(cls, df: DataFrame, boosting: Boosting) -> PooledModel:
        """Fit unscaled ``demand_mw`` on the features of all rows."""
        return cls(fit_pooled(df.fillna(0, FEATURES), FEATURES, boosting))

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``predicted_demand_mw`` (null if any feature is null)."""
        ensemble = self.trees
        features = self.features
        keep_cols = list(keep)
        schema = StructType([rows.schema[name] for name in keep_cols])
        schema.add("predicted_demand_mw", "double")

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _to_feature_matrix(batch, features)
                predictions = pa.array(
                    predict_ensemble(ensemble, x), mask=np.isnan(x).any(axis=1)
                )
                columns = [*batch.select(keep_cols).columns, predictions]
                yield pa.record_batch(
                    columns, names=[*keep_cols, "predicted_demand_mw"]
                )

        return rows.select(*dict.fromkeys([*keep_cols, *features])).mapInArrow(
            score_batches, schema
        )

    def mean_loss_by_size(self, df: DataFrame, loss: str) -> list[float]:
        """Compute the mean ``squared`` or ``absolute`` error at each ensemble size, in one pass."""
        ensemble = self.trees
        features = self.features
        loss_fn = _LOSSES[loss]

        def sum_partition_losses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loss_sums = np.zeros(len(ensemble.leaf_value))
            row_count = 0
            for batch in batches:
                target = _to_feature_matrix(batch, ["demand_mw"]) - ensemble.base
                for chunk, outputs in iter_tree_outputs(
                    ensemble, _to_feature_matrix(batch, features)
                ):
                    loss_sums += loss_fn(target[chunk] - outputs.cumsum(axis=1)).sum(
                        axis=0
                    )
                row_count += len(batch)
            sizes = np.arange(len(loss_sums))
            yield pa.record_batch(
                {"size": sizes, "loss": loss_sums, "rows": [row_count] * len(loss_sums)}
            )

        input_df = df.fillna(0, features).select("demand_mw", *features)
        partial_sums_df = input_df.mapInArrow(
            sum_partition_losses, "size BIGINT, loss DOUBLE, rows BIGINT"
        )
        mean_loss_df = partial_sums_df.groupBy("size").agg(
            F.sum("loss") / F.sum("rows")
        )
        return [mean for _, mean in sorted(mean_loss_df.collect())]

    def save(self, path: str) -> None:
        """Save the ensemble as JSON, so that loading it cannot execute arbitrary code."""
        payload = {
            name: np.asarray(value).tolist()
            for name, value in self.trees._asdict().items()
        }
        json_df = (
            SparkSession.active()
            .range(1, numPartitions=1)
            .select(lit(json.dumps(payload)))
        )
        json_df.write.mode("overwrite").text(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: Sequence[str]
    ) -> PooledModel:
        """Load a model written by ``save`` or stored in MLlib's format."""
        if paths.exists(spark, f"{path}/treesMetadata"):
            return cls(_read_mllib_ensemble(spark, path), tuple(features))
        payload = json.loads(spark.read.text(path).first()[0])
        base, *arrays = (payload[name] for name in Ensemble._fields)
        return cls(Ensemble(base, *map(np.array, arrays)), tuple(features))


def _to_feature_matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    return np.array(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns], dtype=float
    ).T


def _read_mllib_ensemble(spark: SparkSession, path: str) -> Ensemble:
    weights = {
        row[0]: row[-1] for row in spark.read.parquet(f"{path}/treesMetadata").collect()
    }
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{path}/data").collect()
    }
    tree_ids = sorted(weights)
    level_nodes, internal_nodes = [[nodes[tree_id, 0]] for tree_id in tree_ids], [
        [] for _ in tree_ids
    ]
    # Pad the trees to full depth: a leaf above the last level is used as both of its own children.
    while not internal_nodes[0] or any(
        node.leftChild >= 0 for row in level_nodes for node in row
    ):
        internal_nodes = [
            visited + row for visited, row in zip(internal_nodes, level_nodes)
        ]
        level_nodes = [
            [
                nodes.get((tree_id, child_id), node)
                for node in row
                for child_id in (node.leftChild, node.rightChild)
            ]
            for tree_id, row in zip(tree_ids, level_nodes)
        ]
    feature = [
        [max(node.split.featureIndex, 0) for node in row] for row in internal_nodes
    ]
    threshold = [
        [[*node.split.leftCategoriesOrThreshold, np.inf][0] for node in row]
        for row in internal_nodes
    ]
    leaf_value = [
        [weights[tree_id] * node.prediction for node in row]
        for tree_id, row in zip(tree_ids, level_nodes)
    ]
    return Ensemble(0.0, *map(np.array, (feature, threshold, leaf_value)))
