"""Per-area training and inference for gradient-boosted trees, run in NumPy inside Spark tasks.

This module exists because MLlib fits one model per job and cannot fit one per group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate
from operator import and_, iand
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandlake.forecasting.settings import Boosting

# One area's feature matrix (one row per hour) and target demand.
Sample = tuple[np.ndarray, np.ndarray]

# Residuals are quantized to integers with this L1 norm, so that their sums are exact.
_RESIDUAL_SCALE = 2.0**48

# A count is packed into the low bits below each residual, so one addition accumulates both.
_COUNT_BITS = 14
_MAX_PACKED_COUNT = 2**_COUNT_BITS - 1

# Deriving bin totals from this many histogram cells is cheaper than another pass over the rows.
_SMALL_BUNDLE_CELLS = 90

# Areas are trained in batches to amortize NumPy call overhead, limited by the CPU cache size.
_MAX_BATCH_AREAS = 8
_MAX_BATCH_ROWS = 50_000

# Rows and nodes are processed in chunks whose temporary arrays fit in the CPU cache.
_SCORING_CHUNK_SIZE = 128
_SWAP_CHUNK_SIZE = 256
_FIT_CHUNK_SIZE = 2048
_NODE_CHUNK_SIZE = 16

# NumPy copies operands through its buffer unless the buffer is shorter than a node's histogram.
_BUFFER_SIZE = 512

_MAX_TRAVERSAL_ROWS = 100


class Ensemble(NamedTuple):
    """Complete binary trees, one per array row, with their nodes in breadth-first order.

    A row goes right where ``x[feature] > threshold``. An unsplit node has an infinite threshold.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray


def fit_ensemble(x: np.ndarray, y: np.ndarray, boosting: Boosting) -> Ensemble:
    """Fit boosted trees, starting from the mean of ``y``. Training is deterministic."""
    return fit_ensembles([(x, y)], boosting)[0]


def fit_ensembles(samples: Sequence[Sample], boosting: Boosting) -> list[Ensemble]:
    """Fit one ensemble per area in batches. Results are identical to fitting each separately."""
    pending = sorted(range(len(samples)), key=lambda area: -len(samples[area][1]))
    fitted = {}
    while pending:
        batch_size = (
            min(_MAX_BATCH_AREAS, _MAX_BATCH_ROWS // len(samples[pending[0]][1])) or 1
        )
        batch, pending = pending[:batch_size], pending[batch_size:]
        with np.errstate():
            np.setbufsize(_BUFFER_SIZE)
            fitted.update(
                zip(
                    batch,
                    _fit_ensemble_batch([samples[area] for area in batch], boosting),
                )
            )
    return [fitted[area] for area in range(len(samples))]


def predict_ensemble(ensemble: Ensemble, x: np.ndarray) -> np.ndarray:
    """Return the prediction for each row of ``x``."""
    prediction = np.full(len(x), ensemble.base)
    for chunk, outputs in iter_tree_outputs(ensemble, x):
        prediction[chunk] += outputs.sum(axis=1)
    return prediction


def predict_with_swaps(
    ensemble: Ensemble, x: np.ndarray, replacements: np.ndarray
) -> np.ndarray:
    """Predict per row and feature, with only that value of ``x`` taken from ``replacements``.

    Within a chunk, rows on the same side of every threshold share their masks, and duplicate swaps
    are scored once.
    """
    tables, ranks = zip(*_mask_tables(ensemble, np.vstack([x, replacements])))
    x_ranks, swap_ranks = np.hsplit(np.array(ranks), 2)
    order = np.lexsort(x_ranks)
    predictions = np.full(x.shape, ensemble.base)
    all_leaves = 2 ** ensemble.leaf_value.shape[1] - 1
    for rows in (order[chunk] for chunk in _chunks(len(x), _SWAP_CHUNK_SIZE)):
        is_first = np.diff(x_ranks[:, rows], prepend=-1).any(axis=0)
        masks = [
            table.take(idx, axis=0)
            for table, idx in zip(tables, x_ranks[:, rows[is_first]])
        ]
        prefix_mask = np.full_like(masks[0], all_leaves)
        group_ids = is_first.cumsum() - 1
        suffix_masks = list(accumulate(masks[::-1], and_, initial=all_leaves))
        unswapped = _first_leaves(ensemble, suffix_masks.pop()).sum(axis=1)
        for feature, table in enumerate(tables):
            sums = unswapped[group_ids]
            changed = swap_ranks[feature, rows] != x_ranks[feature, rows]
            swaps = (group_ids * len(table) + swap_ranks[feature, rows])[changed]
            group, rank = divmod(distinct := np.unique(swaps), len(table))
            reachable = (prefix_mask & suffix_masks.pop()).take(
                group, axis=0
            ) & table.take(rank, axis=0)
            sums[changed] = _first_leaves(ensemble, reachable).sum(1)[
                distinct.searchsorted(swaps)
            ]
            predictions[rows, feature] += sums
            prefix_mask &= masks[feature]
    return predictions


def iter_tree_outputs(
    ensemble: Ensemble, x: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield per-tree outputs by row chunk. For small inputs, traversal is faster than bitmasks."""
    if len(x) <= _MAX_TRAVERSAL_ROWS:
        yield slice(None), _walk(ensemble, x)
        return
    lookups = _mask_tables(ensemble, x)
    for chunk in _chunks(len(x), _SCORING_CHUNK_SIZE):
        masks = (table.take(ranks[chunk], axis=0) for table, ranks in lookups)
        yield chunk, _first_leaves(ensemble, reduce(iand, masks))


def _walk(ensemble: Ensemble, x: np.ndarray) -> np.ndarray:
    n_trees, n_internal = ensemble.feature.shape
    values = x.ravel()
    row_start = np.arange(len(x))[:, None] * x.shape[1]
    tree = np.arange(n_trees)
    node = np.zeros(n_trees, np.intp)
    for _ in range(n_internal.bit_length()):
        flat_idx = tree * n_internal + node
        value = values.take(row_start + ensemble.feature.take(flat_idx))
        node = 2 * node + 2 - (value <= ensemble.threshold.take(flat_idx))
    return ensemble.leaf_value[tree, node - n_internal]


def _mask_tables(
    ensemble: Ensemble, x: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each feature's leaf bitmask lookup table and each row's index into it.

    Bitmasks replace tree traversal (QuickScorer; Lucchese et al., 2015). Branching right at a node
    eliminates the leaves of its left subtree. The masks for each feature value are precomputed for
    all trees at once, and a row's exit leaf is the first one that no feature eliminates.
    """
    n_trees, n_leaves = ensemble.leaf_value.shape
    all_leaves = 2**n_leaves - 1
    mask_dtype = np.min_scalar_type(all_leaves)
    right_branch_masks = np.array(
        [
            all_leaves ^ ((2 ** (width // 2) - 1) << first_leaf)
            for width in (
                n_leaves >> level for level in range(n_leaves.bit_length() - 1)
            )
            for first_leaf in range(0, n_leaves, width)
        ],
        mask_dtype,
    )
    lookups = []
    for feature, values in enumerate(x.T):
        tree, node = np.nonzero(ensemble.feature == feature)
        thresholds, rank = np.unique(
            ensemble.threshold[tree, node], return_inverse=True
        )
        masks = np.full((len(thresholds) + 1, n_trees), all_leaves, mask_dtype)
        np.bitwise_and.at(masks, (rank + 1, tree), right_branch_masks[node])
        lookups.append(
            (np.bitwise_and.accumulate(masks), np.searchsorted(thresholds, values))
        )
    return lookups


def _first_leaves(ensemble: Ensemble, reachable: np.ndarray) -> np.ndarray:
    n_trees, n_leaves = ensemble.leaf_value.shape
    leaf_idx = np.bitwise_count(reachable ^ (reachable - 1)).astype(np.intp)
    leaf_idx += np.arange(-1, n_trees * n_leaves - 1, n_leaves)
    return ensemble.leaf_value.take(leaf_idx, mode="wrap")


class _BinnedRows:
    """A binned feature matrix, with bins numbered consecutively across all features.

    Correlated features, such as an hour and its sine, are bundled. Each row contributes to one
    histogram cell per bundle, and a feature's bin totals are derived from its bundle's cells.

    ``x`` concatenates areas of the given ``lengths``. Each area has its own bin edges and is padded
    to the length of the longest.
    """

    def __init__(
        self, x: np.ndarray, max_bins: int, lengths: Sequence[int] = ()
    ) -> None:
        self.lengths = lengths = np.array(lengths or [len(x)])
        self.filled = np.arange(lengths.max()) < lengths[:, None]
        areas = np.split(x, lengths.cumsum()[:-1])
        edges = [
            [_compute_bin_edges(values, max_bins) for values in area.T]
            for area in areas
        ]
        n_bins = np.max([list(map(len, area_edges)) for area_edges in edges], axis=0)
        self.feature = np.repeat(np.arange(len(n_bins)), n_bins)
        self.edge = np.full((len(areas), sum(n_bins)), np.inf)
        self.all_rows = np.packbits(
            np.pad(self.filled, [(0, 0), (0, -lengths.max() % 64)]), axis=1
        )
        # Per area and bin, a bitmask of the rows that go right when splitting at that bin.
        self.goes_right = np.zeros((*self.edge.shape, self.all_rows.shape[1]), np.uint8)
        bins = np.empty(x.T.shape, np.min_scalar_type(max_bins))
        for area, area_bins in enumerate(np.hsplit(bins, lengths.cumsum()[:-1])):
            for feature, (feature_edges, row_bins) in enumerate(
                zip(edges[area], area_bins)
            ):
                span = slice(n_bins[:feature].sum(), n_bins[: feature + 1].sum())
                self.edge[area, span][: len(feature_edges)] = feature_edges
                row_bins[:] = np.searchsorted(
                    self.edge[area, span], areas[area][:, feature]
                )
                _fill_bin_bitmasks(row_bins, self.goes_right[area, span])

        bundles, bundle_ids = _bundle_features(bins)
        widths = [bundle.max() + 1 for bundle in bundles]
        cell_offsets = np.cumsum(widths) - widths
        self.width = sum(widths)
        cells = (np.array(bundles) + cell_offsets[:, None]).astype(
            np.min_scalar_type(self.width)
        )
        self.cells = np.zeros((self.filled.size, len(bundles)), cells.dtype)
        self.cells[self.filled.ravel()] = cells.T
        # Build the prefix-sum scan order: for each feature, its bundle's cells sorted by bin.
        scan_order = []
        bin_ends = []
        feature_offsets = [0]
        for row_bins, size, bundle in zip(bins, n_bins, bundle_ids):
            cell_bins = np.empty(widths[bundle], np.intp)
            cell_bins[bundles[bundle]] = row_bins
            scan_order.append(cell_offsets[bundle] + cell_bins.argsort())
            bin_ends.append(
                feature_offsets[-1]
                + np.bincount(cell_bins, minlength=size)[:size].cumsum()
                - 1
            )
            feature_offsets.append(feature_offsets[-1] + len(cell_bins))
        self._walk = np.concatenate(scan_order)
        self._stops = np.concatenate(bin_ends)
        self._first_leg = slice(feature_offsets[1])
        self._turns = np.array(feature_offsets[1:-1], np.intp)

        count_dtype = np.int16 if lengths.max() < 2**15 else np.int32
        self._by_cell, cell_counts = [], np.empty((len(areas), self.width), np.intp)
        for area_cells, counts in zip(
            np.hsplit(cells, lengths.cumsum()[:-1]), cell_counts
        ):
            counts[:] = np.bincount(area_cells.ravel(), minlength=self.width)
            order = area_cells.argsort(None, "stable") % area_cells.shape[1]
            nonempty = np.flatnonzero(counts)
            starts = (counts.cumsum() - counts)[nonempty]
            self._by_cell.append(
                (pa.array(order.astype(count_dtype)), nonempty, starts)
            )
        self._root_counts = self._left_of_bins(cell_counts).astype(count_dtype)

    def root_totals(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``left_totals`` for each area's root, using the precomputed grouping by cell."""
        histogram = np.zeros((len(units), self.width), np.int64)
        for totals, residuals, (order, nonempty, starts) in zip(
            histogram, units, self._by_cell
        ):
            sorted_residuals = pc.take(residuals, order, boundscheck=False)
            totals[nonempty] = np.add.reduceat(sorted_residuals.to_numpy(), starts)
        return self._root_counts, self._left_of_bins(histogram)

    def left_totals(
        self,
        rows: np.ndarray,
        node_ids: np.ndarray,
        nodes: int,
        packed_stats: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and residual sum of the ``rows`` that go left, per node and bin."""
        if min(len(rows), self.lengths.max()) > _MAX_PACKED_COUNT:
            if np.bincount(node_ids).max() > _MAX_PACKED_COUNT:
                chunks = _chunks(len(rows), _MAX_PACKED_COUNT)
                partials = (
                    self.left_totals(rows[chunk], node_ids[chunk], nodes, packed_stats)
                    for chunk in chunks
                )
                return tuple(map(sum, zip(*partials)))
        histogram = np.zeros(nodes * self.width, np.int64)
        offsets = node_ids * self.width
        weights = packed_stats.take(rows)[None]
        for chunk in _chunks(len(rows), _FIT_CHUNK_SIZE):
            cells = self.cells.take(rows[chunk], axis=0, mode="wrap").T.astype(
                np.intp, "C"
            )
            cells += offsets[chunk]
            np.add.at(
                histogram,
                cells.ravel(),
                weights[:, chunk].repeat(len(cells), axis=0).ravel(),
            )
        left = self._left_of_bins(histogram)
        counts = left.astype(self._root_counts.dtype) & _MAX_PACKED_COUNT
        return counts, np.right_shift(left, _COUNT_BITS, out=left)

    def _left_of_bins(self, histogram: np.ndarray) -> np.ndarray:
        ordered = histogram.reshape(-1, self.width).take(
            self._walk, axis=1, mode="wrap"
        )
        # Each feature's cells sum to the node total, so subtracting it resets the prefix sum.
        ordered[:, self._turns] -= ordered[:, self._first_leg].sum(
            axis=1, keepdims=True
        )
        return ordered.cumsum(axis=1, out=ordered).take(
            self._stops, axis=1, mode="wrap"
        )


def _fill_bin_bitmasks(bins: np.ndarray, out: np.ndarray) -> None:
    """Fill ``out`` with one bitmask per bin, marking the rows that fall in a higher bin."""
    bin_masks = np.zeros((len(out) + 1, out.shape[1]), np.uint8)
    row = np.arange(len(bins))
    byte_idx = bins.astype(np.intp) * out.shape[1] + (row >> 3)
    np.add.at(bin_masks.ravel(), byte_idx, (128 >> (row & 7)).astype(np.uint8))
    np.bitwise_or.accumulate(
        bin_masks.view(np.uint64)[:0:-1], out=out.view(np.uint64)[::-1]
    )


def _bundle_features(bins: np.ndarray) -> tuple[list[np.ndarray], list[int]]:
    """Return each row's cell index per bundle, and each feature's bundle index.

    A feature is merged into a bundle if their joint cardinality is small, or at most slightly
    larger than the sum of their separate cardinalities.
    """
    bundles, bundle_ids = [], []
    for row_bins in bins.astype(np.intp):
        n_bins = row_bins.max() + 1
        for bundle_id, cells in enumerate(bundles):
            pairs = cells * n_bins + row_bins
            seen = np.bincount(pairs) > 0
            if np.count_nonzero(seen) <= max(
                1.1 * (cells.max() + 1 + n_bins), _SMALL_BUNDLE_CELLS
            ):
                bundles[bundle_id] = (seen.cumsum() - 1).take(pairs)
                bundle_ids.append(bundle_id)
                break
        else:
            bundle_ids.append(len(bundles))
            bundles.append(((np.bincount(row_bins) > 0).cumsum() - 1).take(row_bins))
    return bundles, bundle_ids


def _chunks(rows: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, rows, size)]


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    sorted_values = np.sort(values)
    points = np.unique(sorted_values)
    if len(points) > max_bins:
        ranks = ((len(values) - 1) * np.linspace(0, 1, max_bins)).astype(np.intp)
        points = (
            points[-1:] if np.isnan(points[-1]) else np.unique(sorted_values[ranks])
        )
    return np.append(points[:-1] / 2 + points[1:] / 2, np.inf)


def _fit_ensemble_batch(
    samples: Sequence[Sample], boosting: Boosting
) -> Iterator[Ensemble]:
    xs, ys = zip(*samples)
    binned = _BinnedRows(
        np.hstack([x.T for x in xs]).T, boosting.bins, list(map(len, ys))
    )
    residual = np.zeros(binned.filled.shape)
    residual[binned.filled] = np.concatenate([y - y.mean() for y in ys])
    splits, leaf_values = [], []
    for _ in range(boosting.trees):
        l1_norms = [
            [np.abs(padded[: len(y)]).sum() or 1] for padded, y in zip(residual, ys)
        ]
        quantized = np.rint(residual / l1_norms * _RESIDUAL_SCALE).astype(np.int64)
        split_bins, leaf_ids, leaf_sizes = _grow_trees(binned, quantized, boosting)
        sums = np.bincount(leaf_ids.ravel(), residual.ravel(), len(leaf_sizes))
        update = boosting.learning_rate * sums / (leaf_sizes + boosting.l2_penalty)
        for padded, area_leaf_ids, y in zip(residual, leaf_ids, ys):
            padded[: len(y)] -= update.take(area_leaf_ids[: len(y)], mode="wrap")
        splits.append(split_bins)
        leaf_values.append(update.reshape(len(ys), -1))
    for y, edges, bin_idx, values in zip(
        ys, binned.edge, np.stack(splits, 1), np.stack(leaf_values, 1)
    ):
        yield Ensemble(y.mean(), binned.feature[bin_idx], edges[bin_idx], values)


def _grow_trees(
    binned: _BinnedRows, units: np.ndarray, boosting: Boosting
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree per area. Return each node's split bin, each row's leaf and each leaf's size.

    ``units`` holds the quantized residuals. Nodes in a level are numbered consecutively across
    areas, and each has a bitmask of its rows. Only nodes with enough rows to split are expanded.
    Histograms are built for the smaller child only; the sibling's is derived by subtracting from
    the parent's.
    """
    (n_areas, max_rows), min_split_rows = (
        binned.filled.shape,
        2 * boosting.min_leaf_rows,
    )

    def union_row_masks(masks: np.ndarray) -> np.ndarray:
        area_masks = masks.reshape(n_areas, -1, masks.shape[1])
        return np.unpackbits(
            np.bitwise_or.reduce(area_masks, axis=1), axis=1, count=max_rows
        )

    nodes, node_masks, split_bins = np.arange(n_areas), binned.all_rows, []
    node_ids = nodes.astype(np.min_scalar_type((n_areas << boosting.depth) - 1))[
        :, None
    ]
    (counts, sums), packed_stats = binned.root_totals(units), (units << _COUNT_BITS) + 1
    for level in range(boosting.depth):
        level_splits = np.full(len(node_masks), len(binned.feature) - 1)
        for chunk in _chunks(len(nodes), _NODE_CHUNK_SIZE):
            level_splits[nodes[chunk]] = _find_best_splits(
                counts[chunk], sums[chunk], boosting
            )
        split_bins.append(level_splits.reshape(n_areas, -1))
        best_bins = level_splits[nodes]
        right = np.zeros(node_masks.shape, np.uint8)
        right[nodes] = binned.goes_right[nodes >> level, best_bins]
        right &= node_masks
        node_ids = node_ids + node_ids + union_row_masks(right)
        node_masks = np.concatenate([node_masks ^ right, right], axis=1).reshape(
            2 * len(level_splits), -1
        )
        if level + 1 == boosting.depth:
            break

        n_left = counts[np.arange(len(nodes)), best_bins]
        n_right = counts[: len(nodes), -1] - n_left
        parents = (
            (n_right != 0) & (np.maximum(n_left, n_right) >= min_split_rows)
        ).nonzero()[0]
        too_small = np.minimum(n_left, n_right)[parents] < min_split_rows
        parents = parents[too_small.argsort(kind="stable")]
        smaller = (2 * nodes + (n_right < n_left))[parents]
        nodes = np.concatenate(
            [smaller ^ 1, smaller[: len(smaller) - np.count_nonzero(too_small)]]
        )
        if len(smaller):
            child_masks = np.zeros(node_masks.shape, np.uint8)
            child_idx = np.zeros(len(node_masks), np.intp)
            child_masks[smaller], child_idx[smaller] = node_masks[smaller], np.arange(
                len(smaller)
            )
            rows = union_row_masks(child_masks).ravel().view(bool).nonzero()[0]
            child_hists = binned.left_totals(
                rows, child_idx.take(node_ids.take(rows)), len(smaller), packed_stats
            )
            counts, sums = (
                _with_sibling_histograms(child_hist, parent_hist, parents)[: len(nodes)]
                for child_hist, parent_hist in zip(child_hists, (counts, sums))
            )
    leaf_sizes = np.bitwise_count(node_masks.view(np.uint64)).sum(axis=1)
    return np.hstack(split_bins), node_ids.astype(np.intp), leaf_sizes


def _with_sibling_histograms(
    child_hist: np.ndarray, parent_hist: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Return the sibling histograms (parent minus child), followed by the child histograms."""
    siblings, children = stacked = np.empty((2, *child_hist.shape), parent_hist.dtype)
    children[:] = child_hist
    parent_hist.take(parents, axis=0, out=siblings, mode="wrap")
    siblings -= children
    return stacked.reshape(-1, child_hist.shape[1])


def _find_best_splits(
    counts: np.ndarray, sums: np.ndarray, boosting: Boosting
) -> np.ndarray:
    """Return each node's best split bin, or the last bin (all rows left) if no gain is positive."""
    right_counts = counts[:, -1:] - counts
    is_valid = np.minimum(counts, right_counts) >= boosting.min_leaf_rows
    gain = sums.astype(np.float32)
    right_score = (sums[:, -1:] - sums).astype(np.float32)
    for score, n_rows in ((gain, counts), (right_score, right_counts)):
        score *= score
        score /= n_rows.astype(np.float32) + boosting.l2_penalty
    gain += right_score
    gain -= gain[:, -1:].copy()
    gain *= is_valid
    best_bins = gain.argmax(axis=1)
    return np.where(
        gain[np.arange(len(best_bins)), best_bins] > 0, best_bins, gain.shape[1] - 1
    )
