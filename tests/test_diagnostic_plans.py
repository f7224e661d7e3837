"""Test the statistical plans against brute-force implementations, using inputs prepared by DuckDB."""

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_rows, iter_series

PANEL_KEYS_AND_ORDER = (["series_id", "currency"], "price_date")
PRICES = ("close", "high", "low")


def _price_changes(bars: pd.DataFrame) -> dict[str, np.ndarray]:
    return {f"{price}_change": np.diff(bars[f"{price}_price"]) for price in PRICES}


def _p_value(
    tau: float | None, bounds: tuple, small_p_coeffs: list, large_p_coeffs: list
) -> float | None:
    if tau is None:
        return None
    if not bounds[0] <= tau <= bounds[2]:
        return float(tau > 0)
    return NormalDist().cdf(
        np.polynomial.polynomial.polyval(
            tau, small_p_coeffs if tau <= bounds[1] else large_p_coeffs
        )
    )


def _unit_root_test(x: np.ndarray) -> tuple:
    lag, n_obs, tau = brute_force.dickey_fuller(x, constant=True)
    p_value = _p_value(
        tau,
        (-18.83, -1.61, 2.74),
        [2.1659, 1.4412, 0.038269],
        [1.7339, 0.93202, -0.12745, -0.010368],
    )
    return lag, n_obs, tau, p_value


@pytest.mark.plans("open_close_noise_tests")
def test_noise_tests(result_of, data_dir, defined):
    expected = []
    for key, bars in iter_series(defined("price_spreads", data_dir)):
        spreads = bars.open_spread.to_numpy()
        n = len(bars)
        t = (
            spreads.mean() / spreads.std(ddof=1) * n**0.5
            if n > 1 and spreads.std(ddof=1) >= 1e-9
            else None
        )
        durbin_watson = (
            np.sum(np.diff(spreads) ** 2) / (spreads @ spreads)
            if n > 1 and spreads.any()
            else None
        )
        expected.append(
            (
                *key,
                n,
                spreads.mean(),
                t,
                None if t is None else brute_force.t_two_sided_p_value(t, n - 1),
                durbin_watson,
            )
        )
    assert_rows(result_of("open_close_noise_tests"), expected)


@pytest.mark.plans("spread_ljung_box")
def test_ljung_box(result_of, data_dir, defined):
    expected = []
    for key, bars in iter_series(defined("price_spreads", data_dir)):
        x, n = bars.open_spread.to_numpy(), len(bars)
        if np.ptp(x) >= 1e-9:
            acf = brute_force.autocorrelations(x, min(20, n - 1))
            q_stats = n * (n + 2) * np.cumsum(acf**2 / (n - np.arange(1, len(acf) + 1)))
            expected += [
                (*key, lag, q, brute_force.chi_squared_p_value(q, lag))
                for lag, q in enumerate(q_stats, 1)
            ]
    assert_rows(result_of("spread_ljung_box"), expected)


@pytest.mark.plans("close_regressions", "residual_acf")
def test_regressions_and_residual_acf(result_of, data_dir, defined):
    expected_fits, expected_acf = [], []
    for key, pairs in iter_series(
        defined("compared_prices", data_dir), ["series_id", "compared_price"], "row_no"
    ):
        x, y, n = pairs.x.to_numpy(), pairs.close_price.to_numpy(), len(pairs)
        if n < 3 or not np.ptp(x):
            continue
        coefficients, std_errors, _ = brute_force.ols(
            np.column_stack([np.ones(n), x]), y
        )
        residuals = brute_force.ols_residuals(y, x)
        t_tests = [None] * 4
        if residuals is not None:
            t_stats = ((coefficients - [0, 1]) / std_errors)[::-1]
            t_tests = [
                value
                for t in t_stats
                for value in (t, brute_force.t_two_sided_p_value(t, n - 2))
            ]
            acf = brute_force.autocorrelations(residuals, min(20, n - 1))
            expected_acf += [
                (*key, *row)
                for row in zip(range(1, n), acf, brute_force.bartlett_bands(acf, n))
            ]
        expected_fits.append((*key, n, *coefficients, *t_tests))
    assert_rows(result_of("close_regressions"), expected_fits, atol=1e-7)
    assert_rows(result_of("residual_acf"), expected_acf)


@pytest.mark.plans("panel_correlogram")
def test_panel_correlogram(result_of, data_dir, defined):
    expected = []
    for key, changes in iter_series(
        defined("volatility_normalized_changes", data_dir).dropna(),
        *PANEL_KEYS_AND_ORDER,
    ):
        x, n = changes.normalized_change.to_numpy(), len(changes)
        acf = brute_force.autocorrelations(x, max(min(200, n - 1), n // 2))
        pacf_rows = [
            (value, 1.96 / n**0.5)
            for value in brute_force.partial_autocorrelations(acf[: n // 2])
        ]
        rows = zip(
            range(1, n),
            acf,
            brute_force.bartlett_bands(acf, n),
            pacf_rows + [(None, None)] * n,
        )
        expected += [
            (*key, lag, value, band, *pacf_row) for lag, value, band, pacf_row in rows
        ]
    assert_rows(result_of("panel_correlogram"), expected)


@pytest.mark.plans("bar_unit_root_tests")
def test_bar_unit_roots(result_of, data_dir, defined):
    expected = []
    for key, bars in iter_series(defined("clean_hourly_bars", data_dir)):
        levels = {price: bars[f"{price}_price"].to_numpy() for price in PRICES}
        measures = {
            **levels,
            **_price_changes(bars),
            "volume": bars.volume.dropna().to_numpy(),
        }
        expected += [
            (*key, measure, *_unit_root_test(x))
            for measure, x in measures.items()
            if len(x) >= 30
        ]
    assert_rows(result_of("bar_unit_root_tests"), expected, atol=1e-7)


@pytest.mark.plans("identify_arima_orders")
def test_suggested_orders(result_of, data_dir, defined):
    def count_leading_significant_lags(values, bands) -> int:
        return int(np.cumprod(np.abs(values) > bands).sum())

    expected = []
    for key, bars in iter_series(defined("clean_hourly_bars", data_dir)):
        for price, pacf_lags in zip(PRICES, (500, 200, 200)) if len(bars) >= 31 else ():
            differenced = [
                np.diff(bars[f"{price}_price"].to_numpy(), diff_order)
                for diff_order in (0, 1)
            ]
            p_values = [_unit_root_test(x)[-1] for x in differenced]
            diff_order = next(
                (
                    diff_order
                    for diff_order, p in enumerate(p_values)
                    if p is not None and p < 0.05
                ),
                None,
            )
            orders = None, None
            if diff_order is not None:
                n = len(differenced[diff_order])
                acf = brute_force.autocorrelations(
                    differenced[diff_order], min(pacf_lags, n - 1)
                )
                pacf, bands = brute_force.partial_autocorrelations(
                    acf[: n // 2]
                ), brute_force.bartlett_bands(acf, n)
                orders = count_leading_significant_lags(
                    pacf, 1.96 / n**0.5
                ), count_leading_significant_lags(acf[:200], bands[:200])
            expected.append((*key, price, len(bars), *p_values, diff_order, *orders))
    assert_rows(result_of("identify_arima_orders"), expected, atol=1e-7)


@pytest.mark.plans("panel_unit_root_tests")
def test_panel_unit_roots(result_of, data_dir, defined):
    changes = defined("volatility_normalized_changes", data_dir)
    panel = defined("load_currency_panel", data_dir).merge(changes, how="left")
    measures = {
        "level": "price",
        "change": "price_change",
        "normalized_change": "normalized_change",
    }
    expected = []
    for key, rows in iter_series(panel, *PANEL_KEYS_AND_ORDER):
        for measure, col in measures.items():
            if rows[col].count() >= 30:
                *adf_stats, p_value = _unit_root_test(rows[col].dropna().to_numpy())
                expected.append(
                    (
                        *key,
                        measure,
                        *adf_stats,
                        p_value,
                        None if p_value is None else p_value < 0.05,
                    )
                )
    assert_rows(result_of("panel_unit_root_tests"), expected, atol=1e-7)


@pytest.mark.plans("high_low_cointegration")
def test_cointegration(result_of, data_dir, defined):
    response_surface = (
        (-18.86, -2.62, 0.92),
        [2.92, 1.5012, 0.039796],
        [2.1945, 0.64695, -0.29198, -0.042377],
    )
    expected = []
    for key, bars in iter_series(defined("clean_hourly_bars", data_dir)):
        for target in ("high", "low") if len(bars) >= 30 else ():
            residuals = brute_force.ols_residuals(
                bars[f"{target}_price"].to_numpy(), bars.close_price.to_numpy()
            )
            lag, _, tau = (
                [None] * 3
                if residuals is None
                else brute_force.dickey_fuller(residuals, constant=False)
            )
            expected.append((*key, target, lag, tau, _p_value(tau, *response_surface)))
    assert_rows(result_of("high_low_cointegration"), expected, atol=1e-7)


def _assert_near_quantile(
    values: np.ndarray, estimate: float, probability: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert np.sum(values < estimate) <= (probability + 0.002) * len(values) + 1
    assert np.sum(values <= estimate) >= (probability - 0.002) * len(values) - 1


@pytest.mark.plans("approx_trade_size_fences")
def test_approx_iqr_fences_are_within_rank_error(result_of, data_dir):
    ticks = (
        pd.read_parquet(f"{data_dir}/trade_ticks.parquet")
        .drop_duplicates("tick_id")
        .dropna(subset="quantity")
    )
    fences = result_of("approx_trade_size_fences").set_index("series_id")
    assert sorted(fences.index) == sorted(set(ticks.series_id))
    for series_id, sizes in ticks.groupby("series_id").quantity:
        row = fences.loc[series_id]
        _assert_near_quantile(sizes.to_numpy(), row.q1, 0.25)
        _assert_near_quantile(sizes.to_numpy(), row.q3, 0.75)
        assert (row.low_fence, row.high_fence) == (
            row.q1 - 1.5 * (row.q3 - row.q1),
            row.q3 + 1.5 * (row.q3 - row.q1),
        )
        assert (row.n_ticks, row.n_outliers) == (
            len(sizes),
            np.sum(~sizes.between(row.low_fence, row.high_fence)),
        )


@pytest.mark.plans("approx_tick_profile")
def test_approx_tick_profile_is_within_error_bounds(result_of, data_dir, defined):
    ticks = defined("ordered_ticks", data_dir)
    daily_prices = ticks.groupby(["series_id", ticks.ts.dt.normalize()]).price
    profile = result_of("approx_tick_profile").set_index(["series_id", "trade_date"])
    assert len(profile) == daily_prices.ngroups
    for key, prices in daily_prices:
        row = profile.loc[key]
        assert (row.n_ticks, row.min_price, row.max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        assert np.isclose(row.mean_price, prices.mean(), rtol=1e-12)
        assert abs(row.distinct_prices - prices.nunique()) <= 0.05 * prices.nunique()
        _assert_near_quantile(prices.to_numpy(), row.median_price, 0.5)
