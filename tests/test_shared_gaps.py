"""Tests for reusing Kalman filter computations across series segments with the same gap pattern."""

import numpy as np

from barloom.models import kalman
from barloom.models.arima_estimation import Order


def test_variance_computations_do_not_grow_with_repeated_weekly_gaps(monkeypatch):
    variance_counts, observe = [], kalman._observe
    monkeypatch.setattr(
        kalman,
        "_observe",
        lambda *args: variance_counts.append(args[-1].size) or observe(*args),
    )

    def count_variances(n_weeks: int) -> int:
        variance_counts.clear()
        gaps = np.tile([49] + [1] * 119, n_weeks)
        values = np.random.default_rng(0).normal(size=len(gaps))
        decay = np.append(0, 0.8 ** gaps[1:])
        process = Order(1, 0, 0).process(np.full((1, 1, 1), 0.8))
        sse, log_det = kalman.squared_errors(process, gaps[None], values[None, None])
        variances = (1 - decay**2) / (1 - 0.8**2)
        np.testing.assert_allclose(
            sse.item(), ((values - decay * np.roll(values, 1)) ** 2 / variances).sum()
        )
        np.testing.assert_allclose(log_det.item(), np.log(variances).sum())
        return sum(variance_counts)

    assert count_variances(80) == count_variances(8)


def test_with_ones_matches_explicit_column_of_ones():
    rng = np.random.default_rng(1)
    gaps = rng.choice([1, 1, 1, 1, 1, 1, 1, 3], (2, 700))
    gaps[1, 450:] = 0
    values = rng.normal(size=gaps.shape) * (gaps > 0)
    process = Order(2, 0, 2).process(rng.uniform(-0.4, 0.4, (4, 3, 2)))
    expected = kalman.squared_errors(process, gaps, np.stack([values, gaps > 0]))
    np.testing.assert_equal(
        kalman.squared_errors(process, gaps, values[None], with_ones=True), expected
    )
