"""Compare blockwise cointegration, price leadership and lag orders with reference regressions on each full series."""

import numpy as np
import pandas as pd
import pytest

from barloom.cli import main
from barloom.models.long_series import causality_tests_blocks, lag_orders_blocks
from barloom.operators.blocks import split_into_blocks
from barloom.operators.stationarity import (
    adf_overlap,
    cointegration_test,
    cointegration_test_blocks,
)
from barloom.sources.tables import table_path
from tests import brute_force
from tests.awkward_tables import write_table
from tests.support import assert_rows, assert_same_rows, hour, to_pandas


def _cointegration_stats(y: np.ndarray, x: np.ndarray) -> tuple:
    if not np.ptp(x):
        return len(x), *[np.nan] * 5
    (slope, intercept), residuals = np.polyfit(x, y, 1), brute_force.ols_residuals(y, x)
    if residuals is None:
        return len(x), intercept, slope, 0.0, np.nan, np.nan
    lag, _, tau = brute_force.dickey_fuller(residuals, constant=False)
    return (
        len(x),
        intercept,
        slope,
        np.sqrt(residuals @ residuals / (len(x) - 2)),
        lag,
        tau,
    )


def _granger_causality(cause: np.ndarray, effect: np.ndarray, lags: int) -> tuple:
    features, labels = brute_force.build_lag_examples(
        np.column_stack([effect - effect[0], cause - cause[0]]), lags + 1
    )
    full = np.column_stack([features, np.ones(len(labels))])
    if np.linalg.matrix_rank(np.column_stack([full, labels])) <= full.shape[1]:
        return len(labels), np.nan, np.nan, np.nan
    # Features alternate between effect and cause, oldest first.
    restricted = np.delete(full, range(3, features.shape[1], 2), axis=1)
    sse_full, sse_restricted = (
        brute_force.ols(design, labels)[2] for design in (full, restricted)
    )
    wald = (sse_restricted - sse_full) / sse_full * (len(labels) - full.shape[1])
    return (
        len(labels),
        1 - sse_full / sse_restricted,
        wald,
        brute_force.chi_squared_p_value(wald, lags),
    )


def _expected_lag_order_rows(
    series_id: str, x: np.ndarray, max_lags: int
) -> list[tuple]:
    features, labels = brute_force.build_lag_examples(x - x[0], max_lags)
    n = len(labels)
    design = np.insert(features[:, ::-1], 0, 1, axis=1)
    if np.linalg.matrix_rank(np.column_stack([design, labels])) < max_lags + 2:
        return []
    fits = [
        brute_force.ols(design[:, : lags + 1], labels) for lags in range(max_lags + 1)
    ]
    aic, bic = (
        [n * np.log(sse / n) + penalty * len(coefs) for coefs, _, sse in fits]
        for penalty in (2, np.log(n))
    )
    pacf = [np.nan, *(coefs[-1] for coefs, *_ in fits[1:])]
    rows = enumerate(zip(pacf, aic, bic))
    return [
        (series_id, n, lags, *row, lags == np.argmin(aic), lags == np.argmin(bic))
        for lags, row in rows
    ]


@pytest.fixture(scope="module")
def data_dir(sample_dir) -> str:
    """Use only the sample dataset, since the edge-case tables contain no proxy trades."""
    return sample_dir


@pytest.fixture(scope="module")
def log_prices(defined, data_dir) -> dict[tuple, np.ndarray]:
    matched_pdf = (
        defined("tick_proxy_prices", data_dir).dropna().sort_values(["ts", "tick_id"])
    )
    pairs = matched_pdf.groupby(["series_id", "proxy_id"])
    return {
        pair: np.log(rows[["price", "proxy_price"]].to_numpy().T)
        for pair, rows in pairs
        if len(rows) >= 50
    }


@pytest.mark.plans("tick_proxy_cointegration")
def test_cointegration_matches_engle_granger_reference(result_of, log_prices):
    expected = [
        (*pair, *_cointegration_stats(*prices)) for pair, prices in log_prices.items()
    ]
    assert_rows(
        result_of("tick_proxy_cointegration").drop(columns="p_value"),
        expected,
        rtol=1e-6,
        atol=1e-7,
    )


@pytest.mark.plans("tick_price_leadership")
def test_price_leadership_matches_granger_causality_reference(result_of, log_prices):
    expected = []
    for pair, (instrument, proxy) in log_prices.items():
        expected += [
            (*pair, "instrument", *_granger_causality(instrument, proxy, 5)),
            (*pair, "proxy", *_granger_causality(proxy, instrument, 5)),
        ]
    assert_rows(result_of("tick_price_leadership"), expected, rtol=1e-6, atol=1e-7)


@pytest.mark.plans("tick_lag_orders")
def test_lag_orders_match_separate_fit_per_order(result_of, defined, data_dir):
    valid_pdf = (
        defined("screen_trade_prices", data_dir)
        .query("outcome == 'kept'")
        .sort_values(["ts", "tick_id"])
    )
    prices = {
        series_id: rows.price.to_numpy()
        for series_id, rows in valid_pdf.groupby("series_id")
        if len(rows) >= 62
    }
    expected = [
        row
        for series_id, x in prices.items()
        for row in _expected_lag_order_rows(series_id, x, 20)
    ]
    assert_rows(result_of("tick_lag_orders"), expected, rtol=1e-7, atol=1e-7)


def test_handles_blocks_shorter_than_lags_and_degenerate_pairs(scattered):
    walk, other_walk, noise = np.random.default_rng(5).normal(size=(3, 300))
    walk = 50 + walk.cumsum()
    other_walk = 70 + other_walk.cumsum()
    constant = np.full(40, 0.1)
    pairs = {
        "tied": (2 * walk + noise, walk),
        "apart": (other_walk, walk),
        "copy": (2 * walk[:40], walk[:40]),
    }
    pairs |= {
        "flat_y": (constant, walk[:40]),
        "flat_x": (walk[:40], constant),
        "short": (other_walk[:7], walk[:7]),
    }
    rows = [
        (name, hour(i), float(y), float(x))
        for name in pairs
        for i, (y, x) in enumerate(zip(*pairs[name]))
    ]
    df = scattered.createDataFrame(
        rows, "series_id string, ts timestamp_ntz, y double, x double"
    )
    blocks = split_into_blocks(df, ["y", "x"], adf_overlap(), block_rows=9)

    blockwise_pdf = to_pandas(cointegration_test_blocks(blocks, "y", "x"))
    assert_rows(
        blockwise_pdf.iloc[:, [*range(6), 7]],
        [
            (name, *_cointegration_stats(*pairs[name]))
            for name in pairs
            if name != "short"
        ],
    )
    single_task_pdf = to_pandas(
        cointegration_test(df, {"gap": ("y", "x")}).drop("measure")
    )
    assert_same_rows(blockwise_pdf[single_task_pdf.columns], single_task_pdf)

    expected_causality = [
        (name, "x", *_granger_causality(x, y, 2)) for name, (y, x) in pairs.items()
    ]
    expected_causality += [
        (name, "y", *_granger_causality(y, x, 2)) for name, (y, x) in pairs.items()
    ]
    assert_rows(
        causality_tests_blocks(blocks, "y", "x", 2), expected_causality, atol=1e-7
    )
    expected_orders = [
        row
        for name, (y, _) in pairs.items()
        for row in _expected_lag_order_rows(name, y, 4)
    ]
    assert_rows(lag_orders_blocks(blocks, "y", 4), expected_orders)


def test_proxies_command_detects_lagging_market_despite_bad_ticks(spark, tmp_path):
    # Synthetic data: one market lags its proxy by one tick, and another is an independent random walk.
    rng = np.random.default_rng(6)
    liquid, unrelated = 100 * np.exp(rng.normal(0, 0.002, (2, 600)).cumsum(axis=1))
    follower = (
        0.5 * np.append(liquid[0], liquid[:-1]) * np.exp(rng.normal(0, 0.0005, 600))
    )
    liquid[[100, 400]] *= 10
    follower[250] = 0
    markets = {"LIQUID": liquid, "FOLLOWER": follower, "UNRELATED": unrelated}
    trades = [
        (name, hour(i / 60), price)
        for name, prices in markets.items()
        for i, price in enumerate(prices)
    ]
    write_table(
        tmp_path,
        "trade_ticks",
        [(tick_id, *trade, 1, hour(0)) for tick_id, trade in enumerate(trades)] * 2,
    )
    write_table(
        tmp_path,
        "instruments",
        [(name, None, None, None, "LIQUID", None) for name in markets],
    )
    input_paths = [
        table_path(str(tmp_path), table) for table in ("trade_ticks", "instruments")
    ]
    main(["proxies", *input_paths, str(tmp_path / "study")])

    quarantined_pdf = pd.read_parquet(tmp_path / "study/trades/outcome=quarantined")
    assert sorted(quarantined_pdf.tick_id) == [100, 400, 850]
    tracking_pdf = pd.read_parquet(tmp_path / "study/tracking").set_index("series_id")
    assert (tracking_pdf.p_value < 0.001).to_dict() == {
        "FOLLOWER": True,
        "UNRELATED": False,
    }
    assert tracking_pdf.slope["FOLLOWER"] == pytest.approx(1, abs=0.03)
    leaders_pdf = pd.read_parquet(tmp_path / "study/leadership").query(
        "p_value < 0.001"
    )
    assert leaders_pdf[["series_id", "cause"]].to_numpy().tolist() == [
        ["FOLLOWER", "proxy"]
    ]
