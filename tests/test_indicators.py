"""Test technical indicators against known values and check that results are independent of partitioning."""

from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from barloom.operators.indicators import (
    STATE_COLUMN,
    add_indicators,
    atr,
    ema,
    macd,
    rsi,
    with_final_state,
)
from barloom.operators.running_averages import (
    INITIAL_STATE,
    STANDARD_WINDOWS,
    IndicatorWindows,
)
from tests.support import assert_same_rows, collect_column, make_hourly_df

CLOSES = [10, 11, 13, 12, 12, 15]

price_rows = st.lists(
    st.tuples(*[st.integers(-50, 500)] * 3), min_size=2, max_size=120
).map(np.float64)


def _to_bars(df):
    return df.selectExpr(
        "series_id",
        "ts",
        "x AS close_price",
        "x + 1 AS high_price",
        "x - 2 AS low_price",
    )


def test_indicators_match_known_values(spark):
    bars = _to_bars(make_hourly_df(spark, a=CLOSES))
    result = macd(
        atr(rsi(ema(bars, window=3), window=3), window=3), fast=2, slow=3, signal=2
    )
    expected = {
        "ema3": [None, None, 11.75, 11.875, 11.9375, 13.46875],
        "rsi3": [None, None, 100, 64, 64, 89.504373],
        "atr3": [0, 0, 3, 3, 3, 3.333333],
        "macd": [None, None, 0.472222, 0.199074, 0.087191, 0.539480],
        "macd_signal": [None, None, None, 0.290123, 0.154835, 0.411265],
    }
    assert result.columns == [*bars.columns, *expected, "macd_hist"]
    for name, values in expected.items():
        assert collect_column(result, name) == pytest.approx(values, abs=1e-6)


def test_adding_indicator_preserves_existing_indicators(spark):
    with_macd = macd(make_hourly_df(spark, a=CLOSES), "x", fast=2, slow=3, signal=2)
    assert_same_rows(ema(with_macd, "x").drop("ema20"), with_macd)


def test_ema_is_forward_filled_for_null_prices(spark):
    result = ema(make_hourly_df(spark, a=[None, 10, 12, None, 16]), "x", window=1)
    assert collect_column(result, "ema1") == [None, 10, 12, 12, 16]


def test_constant_price_gives_exact_values(spark):
    (last_row,) = (
        add_indicators(make_hourly_df(spark, a=[0.1] * 60), prices="x")
        .orderBy("ts")
        .tail(1)
    )
    assert (
        last_row.ema20,
        last_row.rsi14,
        last_row.atr14,
        last_row.macd,
        last_row.macd_hist,
    ) == (0.1, 100, 0, 0, 0)


@pytest.mark.parametrize("partitions", [3, 40])
def test_splitting_skewed_series_balances_partitions_and_preserves_results(
    spark, partitions
):
    random_walk = 100 + np.cumsum(np.random.default_rng(1).normal(size=500))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = make_hourly_df(
        session,
        a=random_walk[:5],
        hot=[None] * 30 + list(random_walk),
        y=random_walk[:40],
        z=[7],
    )
    result = add_indicators(df, prices="x", split_series=True)
    max_partition_rows = (
        result.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 2 * df.count() / partitions
    assert_same_rows(result, add_indicators(df, prices="x"), rtol=1e-12, atol=1e-11)


def test_final_state_matches_last_row(spark):
    enriched = add_indicators(
        _to_bars(make_hourly_df(spark, a=CLOSES * 10)), keep_state=True
    )
    assert with_final_state(enriched).first()[STATE_COLUMN] == pytest.approx(
        collect_column(enriched, STATE_COLUMN)[-1], rel=1e-13
    )


@settings(deadline=None, database=None)
@given(price_rows, st.data())
def test_resumed_and_merged_block_states_match_single_pass(prices, data):
    split_points = sorted(
        data.draw(st.sets(st.integers(1, len(prices) - 1), max_size=5))
    )
    expected = STANDARD_WINDOWS.advance(INITIAL_STATE, prices)
    resumed_state = merged_state = INITIAL_STATE
    for start, end in pairwise([0, *split_points, len(prices)]):
        block = prices[start:end]
        resumed_state, block_state = (
            STANDARD_WINDOWS.advance(state, block)[-1]
            for state in (resumed_state, INITIAL_STATE)
        )
        merged_state = STANDARD_WINDOWS.leap(
            merged_state, block[: STANDARD_WINDOWS.seeding_rows], block_state
        )
        np.testing.assert_allclose(
            [resumed_state, merged_state],
            [expected[end - 1]] * 2,
            rtol=1e-12,
            atol=1e-11,
        )


@pytest.mark.parametrize("windows", [{"ema": 0}, {"fast": 30}])
def test_rejects_invalid_windows(windows):
    with pytest.raises(ValueError, match="Windows"):
        IndicatorWindows(**windows)
