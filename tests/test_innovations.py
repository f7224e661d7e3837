"""Test the innovations (one-step prediction errors) used for standard errors and residual diagnostics."""

import numpy as np

from barloom.models import kalman
from barloom.models.arima_estimation import Order


def test_innovations_are_exact_across_segments_without_per_observation_merges(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    merge_sizes = []
    original_join = kalman._join
    gaps = rng.integers(1, 4, 1000)
    values = rng.normal(size=1000)
    monkeypatch.setattr(
        kalman,
        "_join",
        lambda left, right: merge_sizes.append(right.log_det.size)
        or original_join(left, right),
    )
    process = Order(1, 0, 0).process(np.full((1, 1, 1), 0.8))
    innovations, variances = kalman.innovations(process, gaps[None], values[None, None])

    decay = np.append(0, 0.8 ** gaps[1:])
    np.testing.assert_allclose(
        innovations.ravel(), values - decay * np.roll(values, 1), atol=1e-12
    )
    np.testing.assert_allclose(variances.ravel(), (1 - decay**2) / (1 - 0.8**2))
    assert sum(merge_sizes) < len(values) / 10
