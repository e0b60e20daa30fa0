"""Compare the vectorised trees with a naive reference implementation of the same algorithm."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlake.forecasting import trees
from demandlake.forecasting.settings import Boosting
from demandlake.forecasting.trees import _BinnedRows, predict_ensemble, fit_ensemble


def fit_exhaustive_tree(x, residual, depth, boosting):
    """Fit a tree by trying every split of every feature and return each row's leaf value."""

    def score(mask):
        return residual[mask].sum() ** 2 / (mask.sum() + boosting.l2_penalty)

    no_split = np.ones(len(x), dtype=bool)
    candidates = [values <= value for values in x.T for value in np.unique(values)]
    min_rows = boosting.min_leaf_rows
    valid_splits = [
        left for left in candidates if min(left.sum(), (~left).sum()) >= min_rows
    ]
    best_split = max(
        [no_split, *valid_splits], key=lambda left: score(left) + score(~left)
    )
    leaf_values = np.full(len(x), residual.sum() / (len(x) + boosting.l2_penalty))
    if depth and best_split is not no_split:
        for mask in (best_split, ~best_split):
            leaf_values[mask] = fit_exhaustive_tree(
                x[mask], residual[mask], depth - 1, boosting
            )
    return leaf_values


def traverse_trees(ensemble, row):
    """Return the index of the leaf that the row reaches in each tree."""
    leaves = []
    for feature, threshold in zip(ensemble.feature, ensemble.threshold):
        node = 0
        while node < len(feature):
            node = 2 * node + 1 + int(row[feature[node]] > threshold[node])
        leaves.append(node - len(feature))
    return leaves


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10_000), st.integers(1, 150), st.integers(1, 4), st.integers(1, 24)
)
def test_fit_matches_exhaustive_search(seed, rows, depth, min_leaf_rows):
    rng = np.random.default_rng(seed)
    x = rng.integers(-5, 6, (rows, 3)).astype(float)
    y = x[:, 0] * x[:, 1] + rng.normal(size=rows)
    boosting = Boosting(
        trees=4, learning_rate=0.5, depth=depth, min_leaf_rows=min_leaf_rows
    )
    expected = np.full(rows, y.mean())
    for _ in range(boosting.trees):
        expected += boosting.learning_rate * fit_exhaustive_tree(
            x, y - expected, depth, boosting
        )
    assert predict_ensemble(fit_ensemble(x, y, boosting), x) == pytest.approx(expected)


@pytest.mark.parametrize("rows", [500, 70_000])
def test_dependent_features_share_histogram_and_keep_optimal_splits(rows):
    rng = np.random.default_rng(rows)
    hour = rng.integers(24, size=rows)
    day = rng.integers(7, size=rows)
    x = np.column_stack([hour, day, np.sin(hour), day > 4, np.cos(hour)])
    y = np.sin(hour) * (day + 2) + rng.normal(size=rows)
    boosting = Boosting(trees=1, learning_rate=1, depth=3)
    expected = y.mean() + fit_exhaustive_tree(x, y - y.mean(), boosting.depth, boosting)
    assert _BinnedRows(x, boosting.bins).cells.shape == (rows, 2)
    assert predict_ensemble(fit_ensemble(x, y, boosting), x) == pytest.approx(expected)


@pytest.mark.parametrize("depth", range(1, 7))
def test_predictions_match_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    x = rng.normal(size=(2000, 4))
    ensemble = fit_ensemble(
        x, np.sin(3 * x).sum(axis=1), Boosting(trees=12, depth=depth)
    )
    x_on_thresholds = rng.choice(
        ensemble.threshold[np.isfinite(ensemble.threshold)], (150, 4)
    )
    x_test = np.vstack([3 * rng.normal(size=(150, 4)), x_on_thresholds])
    expected = [
        ensemble.leaf_value[range(12), traverse_trees(ensemble, row)].sum()
        for row in x_test
    ]
    assert predict_ensemble(ensemble, x_test) - ensemble.base == pytest.approx(expected)


def test_min_leaf_rows_is_enforced_with_millions_of_rows():
    x = np.arange(3_000_000.0)[:, None] // [23, 24, 25] == 0
    y = 1e6 * x[:, 0]
    ensemble = fit_ensemble(x.astype(float), y, Boosting(trees=1, depth=1))
    assert ensemble.feature.tolist() == [[1]]


def test_binning_uses_less_than_one_byte_per_row_and_bin():
    x = np.random.default_rng(0).normal(size=(200_001, 1))
    tracemalloc.start()
    try:
        binned = _BinnedRows(x, 255)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    goes_right = np.unpackbits(binned.goes_right[0], axis=1, count=len(x))
    assert np.array_equal(goes_right, x.T > binned.edge.T)
    assert peak_bytes < goes_right.size


@pytest.mark.parametrize("rows", [16_383, 16_384, 32_767, 32_768])
def test_row_counts_do_not_overflow_at_dtype_limits(rows):
    rng = np.random.default_rng(rows)
    x = rng.integers(6, size=(rows, 3)).astype(float)
    y = 9 * (x[:, 0] > 2) + x[:, 1] * x[:, 2] / 4 + rng.normal(size=rows)
    boosting = Boosting(trees=1, learning_rate=1, depth=3)
    expected = y.mean() + fit_exhaustive_tree(x, y - y.mean(), boosting.depth, boosting)
    np.testing.assert_allclose(
        predict_ensemble(fit_ensemble(x, y, boosting), x), expected
    )


@pytest.mark.parametrize("level", [0.0, 1234.1, -1e200])
def test_constant_target_yields_constant_prediction(level):
    x = np.arange(200.0).reshape(100, 2)
    ensemble = fit_ensemble(x, np.full(100, level), Boosting(trees=5))
    assert predict_ensemble(ensemble, x) == pytest.approx(level)


@pytest.mark.parametrize(
    "setting", [{"depth": 7}, {"trees": 0}, {"bins": 1}, {"l2_penalty": 0}]
)
def test_invalid_boosting_params_are_rejected(setting):
    with pytest.raises(ValueError):
        Boosting(**setting)


@pytest.mark.parametrize("depth", [1, 5, 6])
def test_batched_fit_matches_individual_area_fits(depth):
    rng, datasets = np.random.default_rng(depth), []
    for rows in (700, 1, 40_000, 47, 48, 300, 2000, 1999, 64, 5000, 900):
        hour = rng.integers(rows % 23 + 1, size=rows)
        x = np.column_stack(
            [hour, np.sin(hour), rng.normal(size=(rows, 2)).round(rows % 4)]
        )
        datasets.append((x, rows * (np.sin(x).sum(axis=1) + rng.normal(size=rows))))
    datasets[5][0][:9, 2] = np.nan
    boosting = Boosting(trees=6, depth=depth)
    for dataset, ensemble in zip(
        datasets, trees.fit_ensembles(datasets, boosting), strict=True
    ):
        np.testing.assert_equal(ensemble, fit_ensemble(*dataset, boosting))


@pytest.mark.parametrize("depth", range(1, 7))
def test_small_batches_skip_mask_tables_with_identical_predictions(depth, monkeypatch):
    x = np.random.default_rng(depth).integers(9, size=(2000, 4)).astype(float)
    ensemble = fit_ensemble(x, np.sin(x).sum(axis=1), Boosting(trees=30, depth=depth))
    on_and_off_thresholds = np.asfortranarray(x / 2)
    full_batch_predictions = predict_ensemble(ensemble, on_and_off_thresholds)
    monkeypatch.delattr(trees, "_mask_tables")
    for rows in (0, 1, 24):
        np.testing.assert_equal(
            predict_ensemble(ensemble, on_and_off_thresholds[:rows]),
            full_batch_predictions[:rows],
        )


@pytest.mark.parametrize("depth", range(1, 7))
def test_equivalent_swaps_are_deduplicated_with_identical_predictions(
    depth, monkeypatch
):
    rng = np.random.default_rng(depth)
    x = rng.integers([2, 3, 40], size=(900, 3)).astype(float)
    ensemble = fit_ensemble(x, np.sin(x).sum(axis=1), Boosting(trees=30, depth=depth))
    x[:5, 1] = np.nan
    x_permuted = rng.permutation(x)
    expected = [
        predict_ensemble(ensemble, np.where(mask, x_permuted, x)) for mask in np.eye(3)
    ]
    np.testing.assert_equal(
        trees.predict_with_swaps(ensemble, x, x_permuted).T, expected
    )

    thresholds = [
        np.unique(ensemble.threshold[ensemble.feature == feature])
        for feature in range(3)
    ]
    bins, permuted_bins = (
        list(zip(*map(np.searchsorted, thresholds, rows.T))) for rows in (x, x_permuted)
    )
    distinct_swaps = {
        (a, i, b[i])
        for a, b in zip(bins, permuted_bins)
        for i in range(3)
        if a[i] != b[i]
    }
    scored_counts = []
    original_first_leaves = trees._first_leaves

    def spy_first_leaves(ensemble, reachable):
        scored_counts.append(len(reachable))
        return original_first_leaves(ensemble, reachable)

    monkeypatch.setattr(trees, "_first_leaves", spy_first_leaves)
    monkeypatch.setattr(trees, "_chunks", lambda rows, _: [slice(rows)])
    trees.predict_with_swaps(ensemble, x, x_permuted)
    assert sum(scored_counts) == len(set(bins)) + len(distinct_swaps)
