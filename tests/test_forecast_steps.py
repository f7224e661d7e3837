"""Test the single-row state updates used in recursive forecasts."""

import numpy as np
import pytest
from barloom.models.boosting import BoostingConfig
from barloom.operators import running_averages
from barloom.operators.running_averages import INITIAL_STATE, STANDARD_WINDOWS


def test_single_bar_update_matches_batch_without_array_smoothing(monkeypatch):
    closes = 50 + np.random.default_rng(0).normal(size=80).round().cumsum()
    prices = np.column_stack([closes, closes + 0.4, closes - 0.3])
    expected = STANDARD_WINDOWS.advance(INITIAL_STATE, prices)
    monkeypatch.delattr(running_averages, "_smooth")
    for i in range(STANDARD_WINDOWS.seeding_rows, len(prices)):
        (state,) = STANDARD_WINDOWS.advance(expected[i - 1], prices[i : i + 1])
        np.testing.assert_allclose(state, expected[i], rtol=1e-13, atol=1e-13)
