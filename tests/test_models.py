"""Tests for the models on synthetic series with known structure."""

import numpy as np
import pytest
from barloom.models import arima
from barloom.models.arima_estimation import Order, Sample, estimate
from barloom.models.boosting import BoostingConfig, Trees
from barloom.models.least_squares import fit_lines
from barloom.models.linear import fit_arx
from barloom.operators.lags import Examples, LagDesign
from tests import brute_force
from tests.support import collect_column, hour, make_hourly_df


def _simulate_arma(
    ar: list[float], ma: list[float], size: int, seed: int = 0
) -> np.ndarray:
    values = np.convolve(np.random.default_rng(seed).normal(size=size), [1, *ma])[:size]
    for i in range(len(ar), size):
        values[i] += values[i - len(ar) : i] @ ar[::-1]
    return values


@pytest.mark.parametrize(
    "ar, d, ma",
    [
        ([0.7], 1, [-0.3]),
        ([0.9, -0.5], 0, [0.4, 0.3]),
        ([0.5, 0.2], 1, []),
        ([], 0, [0.6]),
    ],
)
def test_arima_recovers_parameters_with_missing_values(spark, ar, d, ma):
    values = (
        np.cumsum(_simulate_arma(ar, ma, 9000))
        if d
        else 5 + _simulate_arma(ar, ma, 9000)
    )
    values_with_gaps = [
        None if i % 24 > 20 else value for i, value in enumerate(values)
    ]
    fit = arima.fit_arima(
        arima.pack_series(make_hourly_df(spark, a=values_with_gaps), {"x": "x"}),
        Order(len(ar), d, len(ma)),
    ).first()
    assert fit.converged
    assert fit.params == pytest.approx([0 if d else 5, *ar, *ma, 1], abs=0.06)


def test_batched_estimates_match_individual_estimates():
    samples = [
        Sample(np.arange(size) * 3 // 2, _simulate_arma([0.8], [0.2], size, size))
        for size in (45, 64, 131)
    ]
    assert estimate(samples, Order(2, 0, 2)) == [
        estimate([sample], Order(2, 0, 2))[0] for sample in samples
    ]


@pytest.mark.parametrize("seed", range(8))
def test_coefficient_at_bound_does_not_stall_optimization(seed):
    steep_trend = np.cumsum(50 + _simulate_arma([], [], 700, seed))
    (fit,) = estimate([Sample(np.arange(700), steep_trend)], Order(1, 1, 1))
    _, log_likelihoods = brute_force.kalman_filter(
        steep_trend, brute_force.perturb_params(np.array(fit["params"]), True), True
    )
    assert fit["params"][1] > 0.9999
    assert log_likelihoods.max() - log_likelihoods[0] < 0.01


def test_forecast_falls_back_to_last_value_when_series_cannot_be_fitted(spark):
    packed_df = arima.pack_series(
        make_hourly_df(spark, flat=[4] * 50, huge=[1e200, -1e200] * 20, one=[3]),
        {"x": "x"},
    )
    order = Order(1, 1, 1)
    assert collect_column(
        arima.fit_arima(packed_df, order), "series_id", "series_id"
    ) == ["huge"]
    forecasts = arima.arima_forecast(
        arima.fit_arima(packed_df, order, keep_all=True), order, steps=1
    )
    assert collect_column(forecasts, "forecast") == [4, -1e200, 3]
    assert not any(collect_column(forecasts, "converged"))


def test_rolling_forecast_uses_only_its_training_window(spark):
    values = list(_simulate_arma([0.8], [], 100))
    modified_values = [9.0] * 40 + values[40:80] + [None] + [9.0] * 19
    result = arima.rolling_origin_backtest(
        make_hourly_df(spark, a=values, b=modified_values),
        "x",
        Order(1, 0, 0),
        0.8,
        40,
        19,
    )
    first_row, _, gap_row, _ = result.orderBy("series_id", "ts").collect()
    assert (first_row.ts, first_row.n_obs, first_row.actual) == (
        hour(80),
        40,
        values[80],
    )
    assert (gap_row.forecast, gap_row.is_gap, gap_row.actual) == (
        first_row.forecast,
        True,
        9,
    )


def test_unsupported_orders_are_rejected():
    with pytest.raises(ValueError, match="Supported orders"):
        Order(1, 2, 1)


def test_collinear_features_get_minimum_norm_slopes_in_original_units():
    x = _simulate_arma([], [], 10)
    design = LagDesign("y", 1, ("x", "double", "constant"), ("x", "double", "constant"))
    (fit,) = fit_lines(
        Examples(design, np.column_stack([1 + 5 * x, x, 2 * x, np.full(10, 0.1)])), [9]
    )
    assert [fit.intercept, *fit.slopes] == pytest.approx([1, 0, 0, 0, 0, 1, 2, 0])


def test_arx_recovers_exogenous_coefficient(spark):
    df = make_hourly_df(spark, a=_simulate_arma([], [], 40), short=range(5)).selectExpr(
        "*", "3 * x + 2 AS y"
    )
    (model,) = fit_arx(df, LagDesign("y", 1, ("x",), ("x",))).collect()
    assert [model.n_train, model.intercept, *model.slopes] == pytest.approx(
        [39, 2, 0, 0, 3], abs=1e-9
    )


def _predict_greedy_tree(
    features: np.ndarray, residuals: np.ndarray, depth: int
) -> np.ndarray:
    """Return each example's leaf value from a greedy tree built by exhaustive split search."""
    if not depth or not len(residuals):
        return np.full(len(residuals), residuals.sum() / (len(residuals) + 1))
    left_mask = max(
        (
            values <= threshold
            for values in features.T
            for threshold in np.unique(values)
        ),
        key=lambda split_mask: sum(
            residuals[mask].sum() ** 2 / (mask.sum() + 1)
            for mask in (split_mask, ~split_mask)
        ),
    )
    leaf_values = np.empty(len(residuals))
    for child_mask in (left_mask, ~left_mask):
        leaf_values[child_mask] = _predict_greedy_tree(
            features[child_mask], residuals[child_mask], depth - 1
        )
    return leaf_values


def test_boosting_matches_exhaustive_search():
    rng = np.random.default_rng(5)
    features = np.column_stack(
        [*rng.integers(0, 9, (3, 400)), np.arange(400) // 50 % 3, np.ones(400)]
    )
    labels = (
        features[:, 0] * features[:, 3]
        - (features[:, 1] > 4) * 6
        + rng.normal(size=400)
    )
    expected = np.full(400, labels.mean())
    for _ in range(20):
        expected += 0.05 * _predict_greedy_tree(features, labels - expected, 3)
    trees = BoostingConfig(max_trees=20).fit((features.T, labels), (features.T, labels))
    np.testing.assert_allclose(
        Trees.from_row(trees.to_row()).predict(features), expected, atol=1e-9
    )


def test_boosting_keeps_only_trees_that_reduce_validation_error():
    features = np.arange(100.0)[:, None]
    assert (
        BoostingConfig()
        .fit((features.T, features[:, 0]), (features.T, features[::-1, 0]))
        .n_trees
        == 1
    )
