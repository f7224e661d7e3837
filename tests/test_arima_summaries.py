"""Test ARIMA standard errors and residual diagnostics against a sequential Kalman filter and finite differences."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from barloom.models import arima
from barloom.models.arima_estimation import Order
from barloom.operators.residuals import check_residuals
from barloom.session import truncate_lineage
from tests import brute_force
from tests.support import iter_series, make_hourly_df, to_pandas

_MODEL_KEYS = ["series_id", "currency", "measure"]
_TERMS = ["mean", "ar1", "ar2", "ma1", "ma2", "sigma2"]
_INTEGRATED_MEASURES = ("high", "low", "level")
_DIAGNOSTIC_COLS = [
    "n_errors",
    "q_stat",
    "q_p",
    "skewness",
    "kurtosis",
    "jb_stat",
    "jb_p",
    "variance_ratio",
    "variance_p",
]


@pytest.fixture(scope="module")
def grids(data_dir, defined) -> dict[tuple, np.ndarray]:
    """Return the expected training values for each model, with NaN for missing observations."""
    train_grids, closes = (
        {},
        defined("clean_hourly_bars", data_dir).groupby("series_id").close_price,
    )
    for (series_id,), hourly_bars in iter_series(defined("hourly_grid", data_dir)):
        train_grids |= {
            (series_id, "NONE", target): hourly_bars[f"{target}_price"].to_numpy()
            for target in ("high", "low")
        }
        if np.ptp(group := closes.get_group(series_id)):
            z_scores = (hourly_bars.close_price.to_numpy() - group.mean()) / group.std()
            train_grids[series_id, "NONE", "close"] = z_scores[
                : len(hourly_bars) * 98 // 100
            ]
    monthly_sources = {
        "level": "standardize_panel",
        "normalized_change": "volatility_normalized_changes",
    }
    for measure, source in monthly_sources.items():
        rows = (
            defined(source, data_dir)
            .rename(columns={"z_score": "level"})
            .dropna(subset=measure)
        )
        for key, group in iter_series(rows, _MODEL_KEYS[:2], "price_date"):
            months = pd.date_range(
                group.price_date.min(), group.price_date.max(), freq="ME"
            )
            train_grids[*key, measure] = (
                group.set_index("price_date")[measure]
                .reindex(months)
                .to_numpy()[: len(months) * 6 // 10]
            )
    observed = {key: grid[~np.isnan(grid)] for key, grid in train_grids.items()}
    return {
        key: train_grids[key]
        for key, values in observed.items()
        if len(values) >= 30 and np.ptp(values)
    }


def _log_densities(
    grid: np.ndarray, param_vectors: np.ndarray, integrated: bool
) -> np.ndarray:
    """Return each value's log density under each parameter vector. The vectors contain only the estimated terms."""
    params = np.insert(param_vectors, 0, 0.0, axis=1) if integrated else param_vectors
    return np.nan_to_num(
        brute_force.log_densities(
            grid, *brute_force.kalman_steps(grid, params, integrated)
        )
    )


def _opg_information(
    grid: np.ndarray, estimates: np.ndarray, integrated: bool
) -> np.ndarray:
    steps = 1e-6 * np.append(np.ones(len(estimates) - 1), estimates[-1])
    forward, backward = np.split(
        _log_densities(
            grid, estimates + np.vstack([np.diag(steps), -np.diag(steps)]), integrated
        ),
        2,
    )
    scores = (forward - backward) / (2 * steps[:, None])
    return scores @ scores.T


def _negative_hessian(
    grid: np.ndarray, estimates: np.ndarray, integrated: bool
) -> np.ndarray:
    steps = 5e-5 * np.append(np.ones(len(estimates) - 1), estimates[-1])
    n_params = len(estimates)
    offsets = [
        a * u + b * v
        for u, v in product(np.diag(steps), repeat=2)
        for a, b in product((1, -1), repeat=2)
    ]
    log_densities = _log_densities(grid, estimates + offsets, integrated).reshape(
        n_params, n_params, 4, -1
    )
    return -(np.array([1, -1, -1, 1]) @ log_densities).sum(axis=2) / (
        4 * np.outer(steps, steps)
    )


def _is_well_conditioned(information: np.ndarray, coefficients: np.ndarray) -> bool:
    """Return whether finite differences are accurate enough to use as a reference."""
    ar, ma = np.split(coefficients, 2)
    if (
        max(abs(np.append(np.roots([1, *-ar]), np.roots([1, *ma])))) > 0.995
        or min(np.diag(information)) <= 0
    ):
        return False
    scale = np.sqrt(np.diag(information))
    return np.linalg.eigvalsh(information / np.outer(scale, scale))[0] > 1e-4


def _assert_standard_errors_match(
    table: pd.DataFrame, grids: dict, information_fn, rtol: float
) -> None:
    well_conditioned = []
    for key, rows in table.sort_values(
        "term", key=lambda terms: terms.map(_TERMS.index)
    ).groupby(_MODEL_KEYS):
        estimates = rows.estimate.to_numpy()
        integrated = key[2] in _INTEGRATED_MEASURES
        with np.errstate(all="ignore"):
            information = information_fn(grids[key], estimates, integrated)
        well_conditioned.append(
            _is_well_conditioned(information, estimates[1 - integrated : -1])
        )
        if well_conditioned[-1]:
            np.testing.assert_allclose(
                rows.std_error,
                np.sqrt(np.diag(np.linalg.inv(information))),
                rtol,
                err_msg=key,
            )
    assert np.mean(well_conditioned) > 0.3


def _residual_diagnostics(residuals: np.ndarray) -> list[float]:
    n = len(residuals)
    centred = residuals - residuals.mean()
    subset_size = round(len(residuals) / 3)
    q = n * (n + 2) * brute_force.autocorrelations(residuals, 1)[0] ** 2 / (n - 1)
    skewness, kurtosis = (
        np.mean((centred / centred.std()) ** power) for power in (3, 4)
    )
    jb = n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
    ratio = sum(residuals[-subset_size:] ** 2) / sum(residuals[:subset_size] ** 2)
    p_values = brute_force.chi_squared_p_value(
        q, 1
    ), brute_force.variance_ratio_p_value(ratio, subset_size)
    return [
        n,
        q,
        p_values[0],
        skewness,
        kurtosis,
        jb,
        brute_force.chi_squared_p_value(jb, 2),
        ratio,
        p_values[1],
    ]


@pytest.mark.plans("arima_coefficient_table")
def test_standard_errors_match_opg_reference(result_of, grids):
    table = result_of("arima_coefficient_table")
    terms = {"high": _TERMS[1::2], "low": _TERMS[1::2], "level": _TERMS[1:]}
    expected = [
        (*key, term, sum(~np.isnan(grid)))
        for key, grid in grids.items()
        for term in terms.get(key[2], _TERMS)
    ]
    assert sorted(
        table[[*_MODEL_KEYS, "term", "n_obs"]].itertuples(index=False)
    ) == sorted(expected)
    _assert_standard_errors_match(table, grids, _opg_information, rtol=1e-5)
    np.testing.assert_allclose(table.z_stat, table.estimate / table.std_error)
    np.testing.assert_allclose(
        table.p_value,
        [math.erfc(abs(z) / math.sqrt(2)) for z in table.z_stat],
        atol=1e-12,
    )
    np.testing.assert_allclose(table.ci_low, table.estimate - 1.96 * table.std_error)
    np.testing.assert_allclose(table.ci_high, table.estimate + 1.96 * table.std_error)


@pytest.mark.plans("high_low_arima_precision")
def test_observed_information_standard_errors_match_numerical_hessian(result_of, grids):
    table = (
        result_of("high_low_arima_precision")
        .rename(columns={"target": "measure"})
        .assign(currency="NONE")
    )
    _assert_standard_errors_match(table, grids, _negative_hessian, rtol=2e-3)


@pytest.mark.plans("arima_residual_checks")
def test_standardized_residual_diagnostics_match_reference(result_of, grids):
    table = result_of("arima_residual_checks").set_index(_MODEL_KEYS)
    assert sorted(table.index) == sorted(grids)
    for key, row in table.iterrows():
        (means,), (variances,) = brute_force.kalman_steps(
            grids[key], row.params, key[2] in _INTEGRATED_MEASURES
        )
        residuals = (grids[key] - means) / np.sqrt(variances)
        np.testing.assert_allclose(
            list(row[_DIAGNOSTIC_COLS]),
            _residual_diagnostics(residuals[~np.isnan(residuals)]),
            1e-6,
            1e-7,
            err_msg=key,
        )


def test_opg_and_hessian_standard_errors_match_ar1_asymptotic_values(spark):
    rng = np.random.default_rng(3)
    n = 6000
    phi = 0.6
    values = [0.0]
    for noise in rng.normal(0, 2, n - 1):
        values.append(phi * values[-1] + noise)
    fitted = truncate_lineage(
        arima.fit_arima(
            arima.pack_series(make_hourly_df(spark, a=values), {"x": "x"}),
            Order(1, 0, 0),
        )
    )
    expected = {
        "mean": 2 / (1 - phi) / n**0.5,
        "ar1": ((1 - phi**2) / n) ** 0.5,
        "sigma2": 4 * (2 / n) ** 0.5,
    }
    for observed in (False, True):
        table = arima.coefficient_table(fitted, Order(1, 0, 0), observed=observed)
        assert dict(table.select("term", "std_error").collect()) == pytest.approx(
            expected, rel=0.06
        )


def test_standard_errors_are_null_on_root_cancellation_or_overflow(spark):
    values = np.random.default_rng(4).normal(size=60)
    order = Order(1, 1, 1)
    fitted = arima.fit_arima(
        arima.pack_series(
            make_hourly_df(spark, cancel=values, huge=values * 1e200), {"x": "x"}
        ),
        order,
    )
    fitted = truncate_lineage(
        fitted.withColumn(
            "params", expr("IF(series_id = 'huge', params, array(0D, .4, -.4, 1))")
        )
    )
    table = to_pandas(arima.coefficient_table(fitted, order))
    assert len(table) == 6 and np.isfinite(table.estimate).all()
    assert (
        table[["std_error", "z_stat", "p_value", "ci_low", "ci_high"]]
        .isna()
        .all(axis=None)
    )
    assert to_pandas(arima.residual_checks(fitted, order)).n_errors.tolist() == [59, 59]


def test_diagnostics_are_null_for_too_few_or_constant_residuals(spark):
    checks = {
        row.series_id: row
        for row in check_residuals(
            make_hourly_df(spark, one=[2], zeros=[0] * 9), "x"
        ).collect()
    }
    assert checks["one"][1:] == (1, *[None] * 8) and checks["zeros"][1:] == (
        9,
        *[None] * 8,
    )
