"""Tests for scoring trees in batches without delaying early stopping."""

import numpy as np
import pytest

from barloom.models import boosting


def _make_sample(seed: int, n_examples: int) -> boosting.Sample:
    rng = np.random.default_rng(seed)
    columns = rng.normal(size=(12, n_examples))
    columns[1], columns[2] = np.arange(n_examples) // 100, 7
    return columns, columns[0] + rng.normal(size=n_examples)


def test_trees_are_scored_in_batches_of_ten(monkeypatch):
    calls, predict = [], boosting._Scorer.predict
    monkeypatch.setattr(
        boosting._Scorer, "predict", lambda *args: calls.append(1) or predict(*args)
    )
    columns, labels = _make_sample(1, 300)
    trees = boosting.BoostingConfig(max_trees=30).fit(
        _make_sample(0, 1200), (columns, labels)
    )
    assert (trees.n_trees, len(calls)) == (30, 3)
    assert trees.predict_by_column(columns) == pytest.approx(
        trees.predict(columns.T), abs=1e-12
    )


@pytest.mark.parametrize("patience", [1, 3, 10, 25])
def test_early_stopping_triggers_as_soon_as_patience_is_exhausted(
    monkeypatch, patience
):
    calls = []
    left_sums = boosting._SplitCandidates.left_sums
    monkeypatch.setattr(
        boosting._SplitCandidates,
        "left_sums",
        lambda *args: calls.append(1) or left_sums(*args),
    )
    trees = boosting.BoostingConfig(learning_rate=0.5, patience=patience).fit(
        _make_sample(0, 1200), _make_sample(1, 300)
    )
    assert len(calls) == 1 + 4 * (trees.n_trees + patience)
