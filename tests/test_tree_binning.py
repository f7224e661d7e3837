"""Tests for computing split candidates over blocks of features."""

import numpy as np
import pytest

from barloom.models import boosting


@pytest.mark.parametrize("n_coarse", [0, 150])
def test_features_are_sorted_in_blocks_and_split_at_per_feature_quantiles(
    monkeypatch, n_coarse
):
    rng = np.random.default_rng(6)
    sort_calls = []
    sort = np.sort
    columns = rng.normal(size=(200, 801))
    columns[3 : 3 + n_coarse], columns[1], columns[2] = (
        columns[3 : 3 + n_coarse].round(),
        7,
        np.arange(801) // 300,
    )
    monkeypatch.setattr(
        np,
        "sort",
        lambda *args, **kwargs: sort_calls.append(1) or sort(*args, **kwargs),
    )
    splits = boosting._SplitCandidates(columns, 32)
    assert len(sort_calls) < 10

    for i, values in enumerate(columns):
        assert list(dict.fromkeys(splits.threshold[splits.feature == i])) == sorted(
            set(sort(values)[::25])
        )
    for row_indices in (np.arange(5), np.arange(0, 801, 2)):
        weights = rng.integers(-(2**38), 2**38, len(row_indices)).astype(float)
        left_mask = columns[splits.feature][:, row_indices] <= splits.threshold[:, None]
        assert (
            splits.left_sums(row_indices, weights).tolist()
            == (left_mask @ weights).tolist()
        )
