"""Trade-level tests of whether a more liquid market is a suitable proxy for an instrument.

The join key is heavily skewed because a few proxies serve nearly all instruments. Neither a proxy's trades nor the
trades joined to them are ever shuffled into a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, ln

from barloom.columns import KEYS
from barloom.jobs.trade_feed import MIN_TRADES, get_valid_trades
from barloom.models.long_series import causality_tests_blocks
from barloom.operators.as_of import as_of_join
from barloom.operators.bars import TICK_ORDER
from barloom.operators.blocks import BLOCK_ROWS, Blocks, split_into_blocks
from barloom.operators.reshape import skew_join
from barloom.operators.stationarity import adf_overlap, cointegration_test_blocks
from barloom.session import new_work_folder
from barloom.sources.folders import write_table

MAX_AGE = timedelta(hours=1)
_PAIR_KEYS = ("series_id", "proxy_id")


def match_proxy_trades(
    ticks: DataFrame,
    instruments: DataFrame,
    output_folder: str,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """As-of join each instrument's trades to its proxy's latest trade; write and return the result as ``matched``.

    Excludes bad prices on both sides, and instruments that have no proxy or are their own proxy. ``proxy_tick_id``,
    ``proxy_ts`` and ``proxy_price`` are null if the proxy has not traded within ``max_age``, for example when its
    market is closed.
    """
    trades = get_valid_trades(ticks, output_folder)
    pairs = instruments.filter("proxy_id != series_id").select(*_PAIR_KEYS)
    trade_counts = trades.groupBy(*KEYS).agg(count("*").alias("n_rows"))
    trade_counts = write_table(
        trade_counts, new_work_folder(ticks.sparkSession, "sizes")
    )
    proxy_counts = trade_counts.join(
        pairs.selectExpr("proxy_id AS series_id"), "series_id", "semi"
    )
    instrument_trades, proxy_trades = (
        skew_join(trades, markets, KEYS, "n_rows").drop("n_rows")
        for markets in (trade_counts.join(pairs, "series_id"), proxy_counts)
    )
    proxy_trades = proxy_trades.withColumnRenamed("series_id", "proxy_id")
    matched = as_of_join(
        instrument_trades, proxy_trades, ["proxy_id"], TICK_ORDER, "proxy_", max_age
    )
    return write_table(matched, f"{output_folder}/matched")


def analyze_cointegration(
    matched: DataFrame, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Test each instrument with at least 50 matched trades for cointegration with its proxy.

    The instrument's log price is regressed on the proxy's, so ``slope`` is its percent change per 1% change in the
    proxy, and ``residual_sd`` is its relative tracking error. A small ``p_value`` indicates mean-reverting residuals.
    """
    tests = cointegration_test_blocks(
        _build_log_price_blocks(matched, adf_overlap(), block_rows),
        "instrument",
        "proxy",
    )
    return tests.withColumnRenamed("n_rows", "n_trades").drop("n_obs")


def analyze_granger_causality(
    matched: DataFrame, lags: int = 5, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Test Granger causality in both directions, with ``cause`` set to either "proxy" or "instrument".

    Both prices are sampled at the instrument's trade times. A proxy that trades less often has stale prices at those
    times and appears to lag for that reason alone.
    """
    return causality_tests_blocks(
        _build_log_price_blocks(matched, lags + 1, block_rows),
        "instrument",
        "proxy",
        lags,
    )


def analyze_proxy_markets(
    ticks: DataFrame, instruments: DataFrame, output_folder: str
) -> DataFrame:
    """Write the screened ``trades`` and the ``matched``, ``leadership`` and ``tracking`` tables.

    ``leadership`` holds the Granger causality tests. Returns ``tracking``, which holds the cointegration tests.
    """
    matched = match_proxy_trades(ticks, instruments, output_folder)
    write_table(analyze_granger_causality(matched), f"{output_folder}/leadership")
    return write_table(analyze_cointegration(matched), f"{output_folder}/tracking")


def _build_log_price_blocks(
    matched: DataFrame, overlap: Column | int, block_rows: int
) -> Blocks:
    log_cols = {"instrument": ln("price"), "proxy": ln("proxy_price")}
    return split_into_blocks(
        matched.withColumns(log_cols),
        list(log_cols),
        overlap,
        _PAIR_KEYS,
        TICK_ORDER,
        block_rows,
        MIN_TRADES,
    )
