"""Test the ARIMA plans against a reference Kalman filter that iterates over every grid timestamp."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_rows, iter_series, to_pandas

# Maximum log-likelihood gain allowed from a small perturbation of a converged estimate.
LOG_LIKELIHOOD_TOLERANCE = 0.1


def _is_fittable(grid: np.ndarray) -> bool:
    observed = grid[~np.isnan(grid)]
    return len(observed) >= 30 and np.ptp(observed) > 0


def _evaluate_fit(
    train_grid: np.ndarray, horizon: int, params: np.ndarray, integrated: bool
) -> tuple[np.ndarray, float, float]:
    """Return predictions up to ``horizon`` steps past the grid, the log-likelihood, and its best gain under perturbation."""
    assert brute_force.is_admissible(params)
    candidates = brute_force.perturb_params(params, integrated)
    predictions, log_likelihoods = brute_force.kalman_filter(
        np.append(train_grid, [np.nan] * horizon), candidates, integrated
    )
    return (
        predictions[0],
        log_likelihoods[0],
        log_likelihoods.max() - log_likelihoods[0],
    )


def _standardized_grids(defined, data_dir: str):
    closes = defined("clean_hourly_bars", data_dir).groupby("series_id").close_price
    for (series_id,), rows in iter_series(defined("hourly_grid", data_dir)):
        if closes.nunique()[series_id] > 1:
            yield series_id, rows.ts.tolist(), (
                rows.close_price.to_numpy() - closes.mean()[series_id]
            ) / closes.std()[series_id]


def _monthly_grids(defined, data_dir: str):
    for measure, source in {
        "level": "standardize_panel",
        "normalized_change": "volatility_normalized_changes",
    }.items():
        for key, rows in iter_series(
            defined(source, data_dir).dropna(), ["series_id", "currency"], "price_date"
        ):
            months = pd.date_range(
                rows.price_date.min(), rows.price_date.max(), freq="ME"
            )
            yield (*key, measure), months, rows.set_index("price_date").iloc[
                :, -1
            ].reindex(months).to_numpy()


@pytest.mark.plans(
    "high_low_arima_fit", "high_low_arima_fitted", "high_low_arima_forecast"
)
def test_high_and_low_models(result_of, data_dir, defined):
    fits = result_of("high_low_arima_fit").set_index(["series_id", "target"])
    sizes, fitted, forecasts = [], [], []
    for (series_id,), rows in iter_series(defined("hourly_grid", data_dir)):
        for target in ("high", "low"):
            key, grid, timestamps = (
                (series_id, target),
                rows[f"{target}_price"].to_numpy(),
                rows.ts.tolist(),
            )
            if not _is_fittable(grid):
                continue
            fit, observed_idx = fits.loc[key], np.flatnonzero(~np.isnan(grid))
            means, log_likelihood, gain = _evaluate_fit(
                grid, 25, np.array([0, fit.phi, fit.theta, fit.sigma2]), True
            )
            assert fit.log_likelihood == pytest.approx(log_likelihood, abs=1e-3)
            assert gain <= LOG_LIKELIHOOD_TOLERANCE or not fit.converged
            random_walk_variances = np.mean(
                np.diff(grid[observed_idx]) ** 2 / np.diff(observed_idx)
            ) * np.diff(observed_idx)
            assert (
                fit.log_likelihood
                >= -np.sum(np.log(2 * np.pi * random_walk_variances) + 1) / 2 - 1e-6
            )

            sizes.append((*key, len(grid), len(observed_idx)))
            fitted += [
                (
                    *key,
                    timestamps[i],
                    grid[i],
                    i >= len(grid) * 98 // 100,
                    fit.phi,
                    fit.theta,
                    mean,
                    grid[i] - mean,
                )
                for i, mean in enumerate(means[1 : len(grid)], 1)
            ]
            forecasts += [
                (
                    *key,
                    step,
                    timestamps[-1] + pd.Timedelta(hours=step),
                    grid[observed_idx[-1]],
                    fit.phi,
                    fit.theta,
                    mean,
                )
                for step, mean in enumerate(means[len(grid) :], 1)
            ]
    assert fits.converged.mean() >= 0.9
    assert_rows(fits[["n_grid", "n_obs"]].reset_index(), sizes)
    assert_rows(result_of("high_low_arima_fitted"), fitted, atol=1e-7)
    assert_rows(result_of("high_low_arima_forecast"), forecasts)


@pytest.mark.plans("panel_arima_holdout")
def test_monthly_holdout(result_of, data_dir, defined):
    result = result_of("panel_arima_holdout")
    all_params = result.groupby(["series_id", "currency", "measure"]).params.first()
    expected, gains = [], []
    for key, months, grid in _monthly_grids(defined, data_dir):
        n_train = len(months) * 6 // 10
        if _is_fittable(grid[:n_train]):
            means, _, gain = _evaluate_fit(
                grid[:n_train], len(grid) - n_train, all_params[key], key[2] == "level"
            )
            expected += [
                (*key, months[i], grid[i], all_params[key], means[i])
                for i in range(n_train, len(grid))
            ]
            gains.append(gain)
    assert np.mean(np.array(gains) <= LOG_LIKELIHOOD_TOLERANCE) >= 0.9
    assert_rows(result, expected, atol=1e-6)


@pytest.mark.plans("close_arma_holdout")
def test_hourly_holdout(result_of, data_dir, defined):
    result = result_of("close_arma_holdout")
    all_params = result.groupby("series_id").params.first()
    expected, gains = [], []
    for series_id, timestamps, grid in _standardized_grids(defined, data_dir):
        n_train = len(grid) * 98 // 100
        if _is_fittable(grid[:n_train]):
            means, _, gain = _evaluate_fit(
                grid[:n_train], len(grid) - n_train, all_params[series_id], False
            )
            holdout_idx = range(n_train, len(grid))
            expected += [
                (series_id, timestamps[i], grid[i], all_params[series_id], means[i])
                for i in holdout_idx
            ]
            gains.append(gain)
    assert np.mean(np.array(gains) <= LOG_LIKELIHOOD_TOLERANCE) >= 0.9
    assert_rows(result, expected, atol=1e-6)


@pytest.mark.plans("arima_order_comparison")
def test_order_comparison(result_of, data_dir, defined):
    result = result_of("arima_order_comparison")
    all_params = result.set_index(
        ["series_id", "currency", "measure", "arima_order"]
    ).params
    grids = {
        key: grid[: len(grid) * 6 // 10]
        for key, _, grid in _monthly_grids(defined, data_dir)
    }
    for series_id, _, grid in _standardized_grids(defined, data_dir):
        grids[series_id, "NONE", "close"] = grid[: len(grid) * 98 // 100]
    expected, gains = [], []
    for key, grid in grids.items():
        observed_idx = np.flatnonzero(~np.isnan(grid))
        for order, n_params in (
            {"1,1,1": 3, "2,1,2": 5, "2,0,2": 6}.items() if _is_fittable(grid) else ()
        ):
            params, integrated, n_effective = (
                all_params[(*key, order)],
                order[2] == "1",
                len(observed_idx) - 1,
            )
            assert brute_force.is_admissible(params) and (
                n_params > 3 or not params[[0, 2, 4]].any()
            )
            candidates = brute_force.perturb_params(params, integrated)
            candidates = candidates[~candidates[:, [2, 4]].any(axis=1) | (n_params > 3)]
            _, log_likelihoods = brute_force.kalman_filter(grid, candidates, integrated)
            conditional_ll = (
                log_likelihoods[0]
                - brute_force.kalman_filter(
                    grid[: observed_idx[0] + 1], params, integrated
                )[1][0]
            )
            criteria = (
                n_params * penalty - 2 * conditional_ll
                for penalty in (2, np.log(n_effective), 2 * np.log(np.log(n_effective)))
            )
            expected.append(
                (*key, order, len(observed_idx), params, conditional_ll, *criteria)
            )
            gains.append(log_likelihoods.max() - log_likelihoods[0])
    assert np.mean(np.array(gains) <= LOG_LIKELIHOOD_TOLERANCE) >= 0.9
    assert_rows(result.drop(columns="aic_rank"), expected, atol=2e-3)
    ranks = result.sort_values(
        ["series_id", "currency", "measure", "aic"]
    ).aic_rank.tolist()
    assert ranks == [1, 2, 3] * (len(result) // 3)


def test_rolling_origin_backtest(checked_plan, sample_dir, defined):
    result = to_pandas(checked_plan("rolling_origin_backtest", sample_dir))
    all_params = result.set_index(["series_id", "ts"]).params
    expected, gains, error_ratios = [], [], []
    for series_id, timestamps, grid in _standardized_grids(defined, sample_dir):
        origins = [
            i
            for i in range(len(grid) * 98 // 100, len(grid) - 249)
            if _is_fittable(grid[i - 240 : i])
        ]
        errors = []
        for i in origins:
            window = grid[i - 240 : i]
            params = all_params[series_id, timestamps[i]]
            is_gap = np.isnan(grid[i])
            observed, (means, _, gain) = window[~np.isnan(window)], _evaluate_fit(
                window, 1, params, False
            )
            actual = pd.Series(grid[origins]).mean() if is_gap else grid[i]
            expected.append(
                (
                    series_id,
                    timestamps[i],
                    len(observed),
                    is_gap,
                    actual,
                    params,
                    means[-1],
                )
            )
            gains.append(gain)
            errors += [] if is_gap else [(actual - means[-1], actual - observed[-1])]
        error_ratios += [np.divide(*np.square(errors).sum(axis=0))] if errors else []
    assert np.mean(np.array(gains) <= LOG_LIKELIHOOD_TOLERANCE) >= 0.9
    assert np.median(error_ratios) < 2
    assert_rows(result, expected, atol=1e-6)
