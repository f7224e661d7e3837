"""Tests for Python worker memory usage when fitting many ARIMA models."""

import gc
import weakref

import numpy as np

from barloom.models import arima, kalman
from barloom.models.arima_estimation import Order
from tests.support import make_hourly_df


def test_likelihood_frees_transition_matrices_without_gc(monkeypatch):
    def transition_spy(process):
        result = original_transition(process)
        weak_refs.append(weakref.ref(result[0]))
        return result

    weak_refs = []
    original_transition = kalman.transition
    monkeypatch.setattr(kalman, "transition", transition_spy)
    process = Order(1, 0, 1).process(np.full((2, 1, 1), 0.5))
    gc.disable()
    try:
        kalman.squared_errors(process, np.array([[1, 1, 5]]), np.ones((1, 1, 3)))
        assert weak_refs and all(ref() is None for ref in weak_refs)
    finally:
        gc.enable()


def test_partition_count_scales_with_rolling_windows(spark, monkeypatch):
    partition_counts = []
    original_fit = arima.fit_arima

    def fit_spy(windows, order):
        partition_counts.append(windows.rdd.getNumPartitions())
        return original_fit(windows, order)

    monkeypatch.setattr(arima, "fit_arima", fit_spy)
    monkeypatch.setattr(arima, "_TASK_OBSERVATIONS", 80, raising=False)
    df = make_hourly_df(spark, a=np.random.default_rng(0).normal(size=100))
    assert (
        arima.rolling_origin_backtest(df, "x", Order(1, 0, 0), 0.5, 40, 21).count()
        == 30
    )
    assert partition_counts == [15]
