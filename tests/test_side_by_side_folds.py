"""Tests for training boosted trees on multiple folds at once."""

import numpy as np
import pytest

from barloom.models import boosting
from barloom.operators.lags import Examples, LagDesign

_TRAIN_SIZES = [20, 90, 400, 900, 1490]


def _make_examples() -> Examples:
    rng = np.random.default_rng(2)
    hours = np.arange(1500)
    predictor = rng.normal(size=1500)
    columns = (
        predictor * (hours > 300) + rng.normal(size=1500),
        predictor,
        hours % 24,
        hours // 200,
    )
    return Examples(
        LagDesign("x", 3, ("cause", "hour", "era"), ("cause",)),
        np.column_stack(columns),
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"max_depth": 1, "n_bins": 4}, {"max_depth": 4, "leaf_penalty": 0.3}],
)
def test_fit_folds_shares_passes_and_matches_separate_fits(monkeypatch, settings):
    examples = _make_examples()
    model = boosting.BoostingConfig(max_trees=30, **settings)
    separate_fits = [
        model.fit(examples.by_column(0, n * 4 // 5), examples.by_column(n * 4 // 5, n))
        for n in _TRAIN_SIZES
    ]
    calls = []
    left_sums = boosting._SplitCandidates.left_sums
    monkeypatch.setattr(
        boosting._SplitCandidates,
        "left_sums",
        lambda *args: calls.append(1) or left_sums(*args),
    )

    assert [trees.to_row() for trees in model.fit_folds(examples, _TRAIN_SIZES)] == [
        trees.to_row() for trees in separate_fits
    ]
    assert len({trees.n_trees for trees in separate_fits}) > 1
    assert len(calls) == 1 + 30 * 2 ** (model.max_depth - 1)


def test_overflow_in_one_fold_does_not_affect_other_folds():
    examples = _make_examples()
    model = boosting.BoostingConfig(max_trees=5)
    expected = [
        trees.to_row() for trees in model.fit_folds(examples, _TRAIN_SIZES[:-1])
    ]
    examples.matrix[1000, 0] = 1e200
    with np.errstate(over="ignore"):
        *valid_fits, failed_fit = model.fit_folds(examples, _TRAIN_SIZES)
    assert [trees.to_row() for trees in valid_fits] == expected
    assert np.isnan(failed_fit.base)
