"""Tests for accumulating tree split histograms over pairs of features."""

import numpy as np
import pytest

from barloom.models import boosting


@pytest.mark.parametrize("n_features", [9, 10, 75])
def test_left_sums_pairs_features_for_large_nodes_and_is_exact(monkeypatch, n_features):
    rng = np.random.default_rng(1)
    bincount_sizes = []
    bincount = np.bincount
    columns = rng.normal(size=(n_features, 3000))
    columns[0] = columns[0].round(1)
    splits = boosting._SplitCandidates(columns, 32)
    row_indices = np.flatnonzero(rng.random(3000) < 0.4)
    weights = rng.integers(-(2**38), 2**38, len(row_indices)).astype(float)
    monkeypatch.setattr(
        np,
        "bincount",
        lambda bins, *args: bincount_sizes.append(len(bins)) or bincount(bins, *args),
    )

    expected = [
        weights[columns[i, row_indices] <= threshold].sum()
        for i, threshold in zip(splits.feature, splits.threshold)
    ]
    assert splits.left_sums(row_indices, weights).tolist() == expected
    assert sum(bincount_sizes) <= 0.6 * n_features * len(row_indices)
