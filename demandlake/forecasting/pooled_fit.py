"""Distributed histogram-based gradient boosting of a single ensemble.

Rows are cached in blocks, with one byte per feature and a fixed-point residual. Each tree level
runs one Spark job to aggregate histograms, and only the histograms reach the driver. Integer sums
are exact, so the trees do not depend on how the rows are partitioned.

The algorithm follows MLlib's ``GBTRegressor``: the first tree fits demand at full weight, and each
later tree fits the negative gradient of the squared error (twice the residual), with no L2 penalty.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from demandlake.forecasting.settings import Boosting
from demandlake.forecasting.trees import Ensemble
from demandlake.operators.splits import NotEnoughHistory
from demandlake.operators.windows import AREA_HOUR_KEY

# Bin indices with shape (features, rows), and one residual per row.
Block = tuple[np.ndarray, np.ndarray]
# One list of (node, feature, split bin) per level. Bins up to and including the split bin go left.
TreeSplits = list[list[tuple[int, int, int]]]

_MIN_ROWS_PER_TASK = 100_000
_MOST_ROWS_PER_TASK = 8_000_000
_BLOCK_ROWS = 50_000
_REDUCE_FAN_IN = 64
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Residuals are quantized to integers whose absolute values sum to at most this.
_RESIDUAL_SCALE = 2.0**60

# Recompute residuals from the original demand after this many trees to keep the RDD lineage short.
_LINEAGE_TREES = 24


def fit_pooled(
    rows: DataFrame, features: Sequence[str], boosting: Boosting
) -> Ensemble:
    """Fit ``demand_mw`` on the features. Splits and leaf values use all rows, not a subsample."""
    count, max_abs_demand = rows.agg(F.count("*"), F.max(F.abs("demand_mw"))).first()
    if not count:
        raise NotEnoughHistory
    scale = (max_abs_demand or 1) / _RESIDUAL_SCALE * count
    bin_edges = _compute_bin_edges(rows, features, count, boosting)
    bin_counts = [len(edges) for edges in bin_edges]
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(num_cores, count // _MIN_ROWS_PER_TASK),
        math.ceil(count / _MOST_ROWS_PER_TASK),
    )
    base_rdd = current_rdd = _build_binned_blocks(
        rows, features, bin_edges, scale, num_tasks
    ).persist(_STORAGE_LEVEL)
    cached_rdds, trees = [base_rdd], []
    try:
        for iteration in range(boosting.trees):
            if iteration:
                source_rdd, pending_trees = (
                    (current_rdd, trees[-1:])
                    if iteration % _LINEAGE_TREES
                    else (base_rdd, trees)
                )
                current_rdd = source_rdd.map(
                    partial(_update_residuals, trees=list(pending_trees))
                ).persist(_STORAGE_LEVEL)
                cached_rdds.append(current_rdd)
            levels, leaf_means = _grow_tree(current_rdd, bin_counts, boosting)
            weight = 2 * boosting.learning_rate if iteration else 1
            trees.append((levels, np.rint(weight * leaf_means).astype(np.int64)))
            if len(cached_rdds) > 2:
                cached_rdds.pop(1).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()

    feature = np.zeros((len(trees), 2**boosting.depth - 1), np.intp)
    threshold = np.full(feature.shape, np.inf)
    for tree_idx, (levels, _) in enumerate(trees):
        for level, splits in enumerate(levels):
            for node, feature_idx, split_bin in splits:
                position = tree_idx, 2**level - 1 + node
                feature[position], threshold[position] = (
                    feature_idx,
                    bin_edges[feature_idx][split_bin],
                )
    return Ensemble(
        0.0,
        feature,
        threshold,
        np.array([leaf_values for _, leaf_values in trees]) * scale,
    )


def _compute_bin_edges(
    rows: DataFrame, features: Sequence[str], count: int, boosting: Boosting
) -> list[np.ndarray]:
    """Compute the upper edges of approximate quantile bins from a bounded, seeded hash sample."""
    num_bins = min(boosting.bins, count)
    hash_bucket = pmod(xxhash64(lit(boosting.seed), *AREA_HOUR_KEY), count)
    sample = (
        rows.where(hash_bucket < max(num_bins**2, 10_000)).select(*features).toArrow()
    )
    bin_edges = []
    for column in sample.columns:
        values, value_counts = np.unique(
            column.to_numpy().astype(float), return_counts=True
        )
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > num_bins:
            cumulative_counts = value_counts.cumsum().tolist()
            edge_indices = []
            target = stride = len(sample) / num_bins
            for index, (current_count, next_count) in enumerate(
                zip(cumulative_counts, cumulative_counts[1:])
            ):
                if abs(current_count - target) < abs(next_count - target):
                    edge_indices.append(index)
                    target += stride
            midpoints = midpoints[edge_indices]
        bin_edges.append(np.append(midpoints, np.inf))
    return bin_edges


def _build_binned_blocks(
    rows: DataFrame,
    features: Sequence[str],
    bin_edges: list[np.ndarray],
    scale: float,
    tasks: int,
) -> RDD[Block]:
    bin_dtype = np.min_scalar_type(max(map(len, bin_edges)) - 1)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            demand, *columns = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            bins = np.array(list(map(np.searchsorted, bin_edges, columns)), bin_dtype)
            residuals = np.rint(demand / scale).astype(np.int64)
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "units": [residuals.tobytes()]}
            )

    def decode_blocks(records: Iterable[tuple[bytes, bytes]]) -> Iterator[Block]:
        bins, residuals = [], []
        for bin_bytes, residual_bytes in records:
            bins.append(np.frombuffer(bin_bytes, bin_dtype).reshape(len(features), -1))
            residuals.append(np.frombuffer(residual_bytes, np.int64))
            if sum(map(len, residuals)) >= _BLOCK_ROWS:
                yield np.hstack(bins), np.hstack(residuals)
                bins, residuals = [], []
        if residuals:
            yield np.hstack(bins), np.hstack(residuals)

    encoded_df = rows.select("demand_mw", *features).mapInArrow(
        encode_batches, "bins BINARY, units BINARY"
    )
    return encoded_df.repartition(tasks).rdd.mapPartitions(decode_blocks)


def _grow_tree(
    blocks: RDD[Block], sizes: list[int], boosting: Boosting
) -> tuple[TreeSplits, np.ndarray]:
    """Grow one tree and return its splits and the mean residual of each leaf.

    Only the smaller child of each split is aggregated; its sibling comes from histogram
    subtraction.
    """
    bin_offsets = np.cumsum(sizes) - sizes
    bin_to_feature = np.repeat(np.arange(len(sizes)), sizes)
    reduce_depth = 1 if blocks.getNumPartitions() <= _REDUCE_FAN_IN else 2
    levels, pending_nodes, parent_histograms, leaf_means = [], [0], {}, np.zeros(1)
    for level in range(boosting.depth):
        histograms = {}
        if pending_nodes:
            compute_histograms = partial(
                _compute_cumulative_histograms,
                levels=list(levels),
                nodes=pending_nodes,
                sizes=sizes,
            )
            histograms = dict(
                zip(
                    pending_nodes,
                    blocks.mapPartitions(compute_histograms).treeReduce(
                        add, reduce_depth
                    ),
                )
            )
        if level:
            histograms |= {
                node ^ 1: parent_histograms[node >> 1] - histograms[node]
                for node in pending_nodes
            }
        else:
            leaf_means[0] = histograms[0][1, -1] / histograms[0][0, -1]
        splits, pending_nodes, parent_histograms, leaf_means = (
            [],
            [],
            histograms,
            leaf_means.repeat(2),
        )
        for node, left_stats in histograms.items():
            counts, sums = np.stack(
                [left_stats, left_stats[:, -1:] - left_stats], axis=1
            )
            child_means = sums / np.maximum(counts, 1)
            gain = (child_means[0] - child_means[1]) ** 2 * counts[0] * counts[1]
            gain *= counts.min(axis=0) >= boosting.min_leaf_rows
            if gain[best := gain.argmax()] > 0:
                splits.append(
                    (
                        node,
                        int(bin_to_feature[best]),
                        int(best - bin_offsets[bin_to_feature[best]]),
                    )
                )
                leaf_means[2 * node : 2 * node + 2] = child_means[:, best]
                pending_nodes.append(2 * node + int(counts[:, best].argmin()))
        levels.append(splits)
    return levels, leaf_means


def _compute_cumulative_histograms(
    blocks: Iterable[Block], levels: TreeSplits, nodes: list[int], sizes: list[int]
) -> Iterator[np.ndarray]:
    """Yield the left child's row count and residual sum for each node and candidate split bin."""
    max_bins = max(sizes)
    counts, sums = histograms = np.zeros(
        (2, len(sizes), len(nodes) * max_bins), np.int64
    )
    for bins, residuals in blocks:
        offset = np.zeros(1, np.intp)
        if levels:
            node_ids = _assign_nodes(bins, levels)
            rows_by_node = [np.flatnonzero(node_ids == node) for node in nodes]
            offset = np.repeat(
                np.arange(len(nodes)) * max_bins, list(map(len, rows_by_node))
            )
            row_indices = np.concatenate(rows_by_node)
            bins = bins.take(row_indices, axis=1)
            residuals = residuals.take(row_indices)
        # An unpickled array has its own dtype instance, which makes ``add.at`` much slower.
        residuals = residuals.view(sums.dtype)
        for feature_idx, feature_bins in enumerate(bins):
            histogram_indices = feature_bins + offset
            counts[feature_idx] += np.bincount(
                histogram_indices, minlength=counts.shape[1]
            )
            np.add.at(sums[feature_idx], histogram_indices, residuals)
    left_stats = histograms.reshape(2, len(sizes), len(nodes), max_bins).cumsum(axis=3)
    yield np.dstack(
        [left_stats[:, i, :, :size] for i, size in enumerate(sizes)]
    ).swapaxes(0, 1)


def _update_residuals(
    block: Block, trees: list[tuple[TreeSplits, np.ndarray]]
) -> Block:
    bins, residuals = block
    for levels, leaf_values in trees:
        residuals = residuals - leaf_values.take(_assign_nodes(bins, levels))
    return bins, residuals


def _assign_nodes(bins: np.ndarray, levels: TreeSplits) -> np.ndarray:
    """Return each row's node index after applying the splits in ``levels``."""
    node_ids = np.zeros(bins.shape[1], np.uint8)
    for splits in levels:
        goes_right = np.zeros(len(node_ids), bool)
        for node, feature_idx, split_bin in splits:
            goes_right |= (node_ids == node) & (bins[feature_idx] > split_bin)
        node_ids += node_ids + goes_right.view(np.uint8)
    return node_ids
