"""Tests comparing distributed series statistics with NumPy results on each full series."""

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from barloom.jobs import trade_feed
from barloom.models.linear import fit_arx, fit_blocks
from barloom.models.long_series import coefficient_tests_blocks, walk_forward_blocks
from barloom.operators.autocorrelation import white_noise_test
from barloom.operators.bars import TICK_ORDER
from barloom.operators.blocks import split_into_blocks
from barloom.operators.cleaning import clean_ticks
from barloom.operators.grids import interpolate_time
from barloom.operators.lags import LagDesign
from barloom.operators.long_gaps import interpolate_in_cells
from barloom.operators.quantiles import exact_quantiles
from barloom.operators.reshape import skew_join
from barloom.sources.tables import read_table, table_path
from tests import brute_force
from tests.support import (
    assert_rows,
    assert_same_rows,
    get_physical_plan,
    make_hourly_df,
    to_pandas,
)


def _load_trades_by_series(folder: str) -> dict[str, pd.DataFrame]:
    ticks = pd.read_parquet(table_path(folder, "trade_ticks")).drop_duplicates(
        "tick_id"
    )
    return dict(
        iter(
            ticks[np.isfinite(ticks.price)]
            .sort_values(["ts", "tick_id"])
            .groupby("series_id")
        )
    )


def _white_noise_rows(
    series_id: str, x: np.ndarray, lags: int, tested_lags: int
) -> list[tuple]:
    if len(x) < 2 or np.ptp(x) < 1e-9:
        return []
    n = len(x)
    acf = brute_force.autocorrelations(x, min(lags, len(x) - 1))
    q_stats = n * (n + 2) * np.cumsum(acf**2 / (n - np.arange(1, len(acf) + 1)))
    ljung_box = [
        (q_stats[i], brute_force.chi_squared_p_value(q_stats[i], i + 1))
        for i in range(min(tested_lags, len(acf)))
    ]
    ljung_box += [(np.nan, np.nan)] * len(acf)
    return [
        (series_id, i + 1, n, acf[i], band, *ljung_box[i])
        for i, band in enumerate(brute_force.bartlett_bands(acf, n))
    ]


def _expected_tick_autocorrelations(folder: str) -> list[tuple]:
    price_changes = {
        series_id: np.diff(trades.price)
        for series_id, trades in _load_trades_by_series(folder).items()
    }
    return [
        row
        for series_id, x in price_changes.items()
        for row in _white_noise_rows(series_id, x, 200, 20)
    ]


def _backtest(values: np.ndarray, lags: int, n_current: int = 0) -> tuple:
    """Return train and test sizes, the OLS fit, and OLS and naive forecast errors on the last 20% of rows."""
    train, test = (
        brute_force.build_lag_examples(split, lags, n_current)
        for split in np.split(values, [len(values) * 4 // 5])
    )
    errors = test[1] - brute_force.predict_ols(train, test[0])
    naive_forecast = test[0][:, -1 - 2 * n_current]
    return (
        len(train[1]),
        len(test[1]),
        brute_force.fit_min_norm_ols(*train),
        errors,
        test[1] - naive_forecast,
    )


def _expected_random_walk_rows(folder: str) -> list[tuple]:
    rows = []
    for series_id, trades in _load_trades_by_series(folder).items():
        if len(x := trades.price.to_numpy()) >= 50:
            lag, _, tau = brute_force.dickey_fuller(x - x[0], constant=True)
            *split_sizes, (intercept, slopes), errors, naive_errors = _backtest(x, 9)
            scores = np.mean(errors**2), np.mean(abs(errors)), np.mean(naive_errors**2)
            rows.append(
                (
                    series_id,
                    len(x),
                    lag,
                    tau,
                    *split_sizes,
                    [intercept, *slopes[::-1]],
                    *scores,
                )
            )
    return rows


def _expected_fold_rows(
    series_id: str, x: np.ndarray, lags: int, n_folds: int, gap: int
) -> list[tuple]:
    (features, labels), rows = brute_force.build_lag_examples(x, lags), []
    n_test = len(labels) // (n_folds + 1)
    for fold_no in range(n_folds if n_test else 0):
        test_start = len(labels) - (n_folds - fold_no) * n_test
        if (n_train := test_start - gap) >= 2 * (lags + 1):
            test = slice(test_start, test_start + n_test)
            predictions = brute_force.predict_ols(
                (features[:n_train], labels[:n_train]), features[test]
            )
            mse_scores = (
                np.mean((labels[test] - forecast) ** 2)
                for forecast in (predictions, features[test, -1])
            )
            rows.append((series_id, fold_no, n_train, n_test, *mse_scores))
    return rows


def _expected_coefficient_rows(
    series_id: str, terms: list[str], features: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    """Return coefficient rows with classical and robust (sandwich) standard errors from the full design's pseudo-inverse."""
    design = np.insert(features, 0, 1, axis=1)
    coefficients = np.append(*brute_force.fit_min_norm_ols(features, labels))
    classical_se = robust_se = np.full(len(terms), np.nan)
    if np.linalg.matrix_rank(np.column_stack([design, labels])) > len(terms):
        classical_se = brute_force.ols(design, labels)[1]
        robust_se = np.sqrt(
            np.linalg.pinv(design) ** 2 @ (labels - design @ coefficients) ** 2
        )
    return [
        (series_id, len(labels), *row)
        for row in zip(
            terms, coefficients, classical_se, robust_se, coefficients / robust_se
        )
    ]


@pytest.mark.plans("tick_autocorrelation")
def test_tick_autocorrelations_match_brute_force(result_of, data_dir):
    assert_rows(
        result_of("tick_autocorrelation"), _expected_tick_autocorrelations(data_dir)
    )


@pytest.mark.plans("tick_random_walk_study")
def test_random_walk_study_matches_separate_regressions(result_of, data_dir):
    result = result_of("tick_random_walk_study")
    assert_rows(
        result.drop(columns="p_value"),
        _expected_random_walk_rows(data_dir),
        rtol=1e-7,
        atol=1e-7,
    )
    assert result.sort_values("tau").p_value.dropna().is_monotonic_increasing
    assert result.p_value.isna().equals(result.tau.isna())


@pytest.mark.plans("tick_size_study")
def test_size_study_matches_separate_regressions(result_of, data_dir):
    expected = []
    for series_id, trades in _load_trades_by_series(data_dir).items():
        if len(valid_trades := trades[trades.quantity > 0]) >= 50:
            values = np.column_stack(
                [valid_trades.price, np.log(valid_trades.quantity)]
            )
            *split_sizes, (_, slopes), errors, naive_errors = _backtest(
                values, 3, n_current=1
            )
            mse_scores = (
                np.mean(residuals**2)
                for residuals in (errors, _backtest(values[:, 0], 3)[3], naive_errors)
            )
            expected.append((series_id, *split_sizes, slopes[-1], *mse_scores))
    assert_rows(result_of("tick_size_study"), expected, rtol=1e-7, atol=1e-7)


@pytest.mark.plans("tick_walk_forward")
def test_walk_forward_matches_per_fold_fits(result_of, data_dir):
    prices = {
        series_id: trades.price.to_numpy()
        for series_id, trades in _load_trades_by_series(data_dir).items()
        if len(trades) >= 50
    }
    expected = [
        row
        for series_id, x in prices.items()
        for row in _expected_fold_rows(series_id, x, 9, 10, 24)
    ]
    assert_rows(result_of("tick_walk_forward"), expected, rtol=1e-7, atol=1e-7)


@pytest.mark.plans("tick_coefficient_tests")
def test_coefficient_tests_match_reference_formulas(result_of, data_dir):
    terms = [
        "intercept",
        *(f"{col}_lag{lag}" for lag in (3, 2, 1) for col in ("price", "log_size")),
        "log_size",
    ]
    expected = []
    for series_id, trades in _load_trades_by_series(data_dir).items():
        if len(valid_trades := trades[trades.quantity > 0]) >= 50:
            values = np.column_stack(
                [valid_trades.price, np.log(valid_trades.quantity)]
            )
            expected += _expected_coefficient_rows(
                series_id,
                terms,
                *brute_force.build_lag_examples(values, 3, n_current=1),
            )
    result = result_of("tick_coefficient_tests")
    assert_rows(result.drop(columns="p_value"), expected, rtol=1e-6, atol=1e-7)
    tested_terms = result.dropna(subset="t_stat")
    expected_p_values = [
        brute_force.t_two_sided_p_value(row.t_stat, row.n_obs - len(terms))
        for row in tested_terms.itertuples()
    ]
    np.testing.assert_allclose(tested_terms.p_value, expected_p_values, atol=1e-8)


@pytest.mark.parametrize("gap", [0, 70])
def test_walk_forward_handles_cross_block_folds_and_gaps_longer_than_a_fold(
    scattered, gap
):
    random_walk = 1e4 + np.cumsum(np.random.default_rng(3).normal(size=333))
    values = {
        "walk": random_walk,
        "short": random_walk[:20],
        "flat": np.full(120, 0.1),
        "untested": random_walk[:8],
        "no_example": random_walk[:3],
    }
    blocks = split_into_blocks(
        make_hourly_df(scattered, **values), ["x"], 5, block_rows=17
    )
    expected = [
        row
        for series_id, x in values.items()
        for row in _expected_fold_rows(series_id, x, 3, 5, gap)
    ]
    assert_rows(walk_forward_blocks(blocks, LagDesign("x", 3), 5, gap), expected)


def test_standard_errors_aggregate_across_blocks_and_are_null_when_undefined(scattered):
    noise = np.random.default_rng(4).normal(size=400) * np.repeat([1, 30, 1, 1], 100)
    values = {
        "uneven": 50 + noise,
        "flat": np.full(40, 0.5),
        "straight": np.arange(40.0),
        "three_examples": noise[:5],
    }
    blocks = split_into_blocks(
        make_hourly_df(scattered, **values, no_example=[1, 2]), ["x"], 2, block_rows=13
    )
    result = to_pandas(coefficient_tests_blocks(blocks, LagDesign("x", 2)))
    terms = ["intercept", "x_lag2", "x_lag1"]
    expected = [
        row
        for series_id, x in values.items()
        for row in _expected_coefficient_rows(
            series_id, terms, *brute_force.build_lag_examples(x, 2)
        )
    ]
    assert_rows(result.drop(columns="p_value"), expected)
    assert set(result.dropna(subset="p_value").series_id) == {"uneven"}


def test_results_are_unchanged_by_partitioned_blocks_shorter_than_max_lag(
    scattered, awkward_dir
):
    ticks = read_table(scattered, awkward_dir, "trade_ticks")
    white_noise_df = white_noise_test(
        clean_ticks(ticks), "price", of_changes=True, order=TICK_ORDER, block_rows=150
    )
    assert_rows(white_noise_df, _expected_tick_autocorrelations(awkward_dir))
    random_walk_df = trade_feed.analyze_random_walk(ticks, block_rows=20).drop(
        "p_value"
    )
    assert_rows(
        random_walk_df, _expected_random_walk_rows(awkward_dir), rtol=1e-7, atol=1e-7
    )


def test_autocorrelations_are_numerically_stable_with_large_mean(scattered):
    values = {
        "far": 1e7 + np.random.default_rng(0).normal(size=300),
        "two": [1, 3],
        "one": [4],
        "flat": [0.1] * 9,
    }
    white_noise_df = white_noise_test(
        make_hourly_df(scattered, **values, gap=[None]),
        "x",
        lags=12,
        tested_lags=3,
        block_rows=32,
    )
    expected = [
        row
        for series_id, x in values.items()
        for row in _white_noise_rows(series_id, np.array(x, float), 12, 3)
    ]
    assert_rows(white_noise_df, expected, atol=1e-7)


def test_blocks_contain_overlap_followed_by_assigned_rows(scattered):
    lengths = {"long": 103, "exact": 20, "short": 3, "dropped": 2}
    df = make_hourly_df(
        scattered,
        **{series_id: [*range(length), None] for series_id, length in lengths.items()},
    )
    blocks = split_into_blocks(
        df, ["x"], expr("n_rows DIV 8"), block_rows=10, min_rows=3
    )
    expected = [
        (
            series_id,
            start // 10,
            n,
            start,
            overlap,
            list(range(start - overlap, min(start + 10, n))),
            0,
            n - 1,
            (n - 1) / 2,
        )
        for series_id, n in lengths.items()
        for start in range(0, n * (n >= 3), 10)
        for overlap in [min(start, n // 8)]
    ]
    assert sorted(blocks.table.collect()) == sorted(expected)
    with pytest.raises(PythonException, match="overlap by .* but 13 are needed"):
        fit_blocks(blocks, LagDesign("x", 13)).collect()


def test_single_series_fit_is_distributed_and_tree_reduced(scattered):
    rng = np.random.default_rng(1)
    design = LagDesign("x", 4, ("y", "twice", "fixed"), ("y",))
    df = make_hourly_df(scattered, only=np.cumsum(rng.normal(size=4000)) + 500)
    df = df.selectExpr("*", "sin(x * 99) AS y", "2 * y AS twice", "0.1D AS fixed")
    blocks = split_into_blocks(df, design.columns, design.lags, block_rows=10)
    single_task_fit = to_pandas(fit_arx(df, design).drop("train_mse"))
    scattered.conf.set("spark.sql.shuffle.partitions", 40)
    assert_same_rows(
        fit_blocks(blocks, design).drop("n_rows"), single_task_fit, atol=1e-8
    )

    (partition_ids,) = blocks.reduce(
        lambda block: [np.array([float(TaskContext.get().partitionId())])],
        lambda left, right: [np.append(left[0], right[0])],
        lambda n_rows, summary: {"by_block": summary[0]},
        "by_block array<double>",
    ).collect()
    assert (len(partition_ids.by_block), len(set(partition_ids.by_block))) == (400, 40)


def test_quantiles_match_full_sort_across_partitions(scattered):
    rng = np.random.default_rng(2)
    probabilities = [0, 0.001, 0.25, 0.5, 0.75, 0.9, 1]
    values = {
        "spread": [*rng.standard_cauchy(3000), *[None] * 900],
        "tied": rng.geometric(0.3, 2001) - 3,
        "two": [5, -1e300],
        "one": [7, None],
        "none": [None] * 2,
    }
    expected = []
    for series_id, series_values in values.items():
        non_null_values = [value for value in series_values if value is not None]
        expected.append(
            (
                series_id,
                len(series_values),
                len(non_null_values),
                np.quantile(non_null_values or [np.nan], probabilities),
            )
        )
    quantiles = exact_quantiles(make_hourly_df(scattered, **values), "x", probabilities)
    assert_rows(quantiles, expected, rtol=1e-12, atol=0)
    plan = get_physical_plan(quantiles)
    assert "percentile" not in plan
    assert all(
        "_cell" in line for line in plan.splitlines() if "windowspecdefinition" in line
    )


def test_interpolation_across_partitions_matches_single_partition(scattered):
    values = {
        "long": [None] * 90 + [1] + [None] * 400 + [9, None, 2] + [None] * 90,
        "none": [None] * 3,
        "one": [5],
    }
    df = make_hourly_df(
        scattered, **values, patchy=[i**2 if i % 7 < 3 else None for i in range(150)]
    )
    df = df.where("hour(ts) != 5 OR x IS NOT NULL")
    interpolated_df = interpolate_in_cells(df, "x")
    assert_same_rows(interpolated_df, interpolate_time(df, "x"))
    assert len(interpolated_df.inputFiles()) == 7


def test_imputed_sizes_are_independent_of_partitioning(
    scattered, awkward_dir, defined, tmp_path
):
    imputed_df = trade_feed.impute_trade_sizes(
        read_table(scattered, awkward_dir, "trade_ticks"), str(tmp_path)
    )
    assert_same_rows(imputed_df, defined("repair_trade_sizes", awkward_dir))


def test_skew_join_matches_regular_join(spark):
    df = spark.range(200).selectExpr("id", "string(floor(sqrt(id))) AS series_id")
    key_counts = df.groupBy("series_id").count()
    assert_same_rows(
        skew_join(df, key_counts, ["series_id"], "count", n_largest=3),
        df.join(key_counts, "series_id"),
    )


def test_screening_writes_each_trade_once_and_quarantines_outliers(
    spark, awkward_dir, tmp_path
):
    ticks = read_table(spark, awkward_dir, "trade_ticks")
    ticks = ticks.withColumn("quantity", expr("IF(tick_id % 500 = 0, -900, quantity)"))
    for _ in range(2):
        trade_feed.screen_trade_sizes(ticks, str(tmp_path))
    accepted, quarantined = (
        pd.read_parquet(tmp_path / f"trades/outcome={outcome}")
        for outcome in ("kept", "quarantined")
    )
    assert sorted([*accepted.tick_id, *quarantined.tick_id]) == sorted(
        set(to_pandas(ticks).tick_id)
    )
    accepted, quarantined = (
        trades.merge(pd.read_parquet(tmp_path / "fences"))
        for trades in (accepted, quarantined)
    )
    assert (
        accepted.quantity.between(accepted.low_fence, accepted.high_fence)
        | accepted.quantity.isna()
    ).all()
    is_below = quarantined.quantity < quarantined.low_fence
    is_above = quarantined.quantity > quarantined.high_fence
    assert is_below.any() and is_above.any() and (is_below | is_above).all()
    assert quarantined.crossed_fence.equals(
        quarantined.low_fence.where(is_below, quarantined.high_fence)
    )
