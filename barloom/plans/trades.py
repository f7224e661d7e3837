"""Trade feed analysis. The data can be skewed, with one instrument accounting for a large share of all rows."""

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import proxy_markets, trade_feed
from barloom.operators.autocorrelation import white_noise_test
from barloom.operators.bars import TICK_ORDER, ohlcv_bars
from barloom.operators.cleaning import clean_ticks
from barloom.operators.indicators import add_indicators
from barloom.operators.outliers import FENCE_COLUMNS, approx_fence_summary
from barloom.operators.profiles import approx_daily_profile
from barloom.session import new_work_folder
from barloom.sources.tables import read_table


def ticks_to_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trades into hourly OHLCV bars."""
    return ohlcv_bars(clean_ticks(read_table(spark, data_dir, "trade_ticks")))


def ticks_to_enriched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trades into hourly bars and add the six technical indicators."""
    return add_indicators(ticks_to_hourly_bars(spark, data_dir).drop("n_ticks"))


def tick_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMA, RSI and MACD after each trade, splitting long series across tasks."""
    ticks = clean_ticks(read_table(spark, data_dir, "trade_ticks"), carried=())
    return add_indicators(
        ticks, prices="price", order=TICK_ORDER, split_series=True
    ).drop("atr14")


def approx_trade_size_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences for trade size from approximate quartiles and count the outliers."""
    trade_sizes = (
        read_table(spark, data_dir, "trade_ticks")
        .select("tick_id", "series_id", "quantity")
        .distinct()
    )
    summary = approx_fence_summary(trade_sizes, "quantity")
    return summary.selectExpr(
        "series_id", "n_values AS n_ticks", "q1", "q3", *FENCE_COLUMNS, "n_outliers"
    )


def approx_tick_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each instrument's trade prices by day, using approximate aggregates to reduce cost."""
    return approx_daily_profile(
        clean_ticks(read_table(spark, data_dir, "trade_ticks"), carried=())
    )


def screen_trade_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly count and volume of trades whose size is outside the exact IQR fences."""
    return trade_feed.screen_trade_sizes(
        read_table(spark, data_dir, "trade_ticks"), new_work_folder(spark, "screening")
    )


def repair_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute trade sizes that are missing or outside the exact IQR fences using time-based interpolation."""
    return trade_feed.impute_trade_sizes(
        read_table(spark, data_dir, "trade_ticks"), new_work_folder(spark, "repair")
    )


def screen_trade_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept each priced trade or quarantine it as a bad tick, based on a centred 11-trade rolling median."""
    return trade_feed.screen_prices(
        read_table(spark, data_dir, "trade_ticks"), new_work_folder(spark, "misprints")
    )


def tick_proxy_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join valid trades to the latest proxy price within one hour, for instruments with a proxy market."""
    ticks, instruments = (
        read_table(spark, data_dir, table) for table in ("trade_ticks", "instruments")
    )
    return proxy_markets.match_proxy_trades(
        ticks, instruments, new_work_folder(spark, "proxies")
    )


def tick_proxy_cointegration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each instrument's trades track its proxy market and test the pair for cointegration."""
    return proxy_markets.analyze_cointegration(tick_proxy_prices(spark, data_dir))


def tick_price_leadership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for Granger causality in both directions between each instrument's trade prices and its proxy's."""
    return proxy_markets.analyze_granger_causality(tick_proxy_prices(spark, data_dir))


def tick_lag_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PACF and information criteria for up to 20 lags of each instrument's valid trades."""
    return trade_feed.select_lag_orders(
        read_table(spark, data_dir, "trade_ticks"), new_work_folder(spark, "orders")
    )


def tick_random_walk_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check trade prices for a random walk: test for a unit root and compare AR errors with a naive baseline."""
    return trade_feed.analyze_random_walk(read_table(spark, data_dir, "trade_ticks"))


def tick_size_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether adding lagged trade sizes improves price predictions over lagged prices alone."""
    return trade_feed.analyze_trade_sizes(read_table(spark, data_dir, "trade_ticks"))


def tick_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate an AR(9) model against a naive baseline on ten walk-forward folds of each instrument's trades."""
    return trade_feed.cross_validate_trades(read_table(spark, data_dir, "trade_ticks"))


def tick_coefficient_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test lagged prices and sizes as predictors of trade price, using heteroskedasticity-robust standard errors."""
    return trade_feed.compute_trade_term_significance(
        read_table(spark, data_dir, "trade_ticks")
    )


def tick_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF of trade-to-trade price changes up to lag 200, with Ljung-Box tests for the first 20 lags."""
    ticks = clean_ticks(read_table(spark, data_dir, "trade_ticks"), carried=())
    results = white_noise_test(ticks, "price", of_changes=True, order=TICK_ORDER)
    return results.withColumnRenamed("n_values", "n_changes")
