"""Jobs on the full trade feed. It can be arbitrarily skewed, so no step shuffles a whole instrument into one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    ln,
    when,
    window,
    zeroifnull,
)

from barloom.columns import BAR_KEYS, KEYS, alias_columns
from barloom.functions.numeric import floor_fraction
from barloom.models.linear import fit_blocks, score_blocks
from barloom.models.long_series import (
    coefficient_tests_blocks,
    lag_orders_blocks,
    walk_forward_blocks,
)
from barloom.operators import stationarity
from barloom.operators.bars import TICK_ORDER
from barloom.operators.blocks import BLOCK_ROWS, Blocks, split_into_blocks
from barloom.operators.cleaning import clean_ticks
from barloom.operators.lags import LagDesign
from barloom.operators.long_gaps import interpolate_in_cells
from barloom.operators.misprints import flag_bad_prices
from barloom.operators.outliers import (
    FENCE_COLUMNS,
    is_outside_fences,
    distributed_iqr_fences,
)
from barloom.operators.reshape import skew_join
from barloom.session import truncate_lineage, new_work_folder
from barloom.sources.folders import write_table

MIN_TRADES = 50
_OUTCOMES = ("kept", "quarantined")


def screen_trade_sizes(
    ticks: DataFrame, output_folder: str, k: float = 1.5
) -> DataFrame:
    """Quarantine trades whose size is outside their instrument's exact IQR fences.

    Writes each instrument's quartiles and ``fences``. Deduplicated trades, regardless of price, go to either
    ``trades/outcome=kept`` or ``trades/outcome=quarantined``, the latter with ``crossed_fence`` set. Trades with a null
    size are kept. Also writes and returns ``hours``, the hourly trade count and volume for each outcome.
    """
    trades = ticks.distinct()
    sizes = ticks.select("tick_id", "series_id", "quantity").distinct()
    fences = write_table(
        distributed_iqr_fences(sizes, "quantity", k), f"{output_folder}/fences"
    )

    is_outlier, (lower, upper) = is_outside_fences("quantity"), map(col, FENCE_COLUMNS)
    outcome_cols = {
        "crossed_fence": when(col("quantity") < lower, lower).when(is_outlier, upper),
        "outcome": when(is_outlier, "quarantined").otherwise("kept"),
    }
    screened = skew_join(trades, fences, KEYS, "n_rows").select(
        *ticks.columns, *alias_columns(outcome_cols)
    )
    screened = write_table(
        screened, f"{output_folder}/trades", partition_by=["outcome"]
    )

    has_outcome = {outcome: col("outcome") == outcome for outcome in _OUTCOMES}
    size = col("quantity").cast("double")
    totals = {f"n_{outcome}": count_if(has_outcome[outcome]) for outcome in _OUTCOMES}
    totals |= {
        f"{outcome}_volume": zeroifnull(F.sum(when(has_outcome[outcome], size)))
        for outcome in _OUTCOMES
    }
    hourly = (
        screened.withColumn("ts", window("ts", "1 hour")["start"])
        .groupBy(*BAR_KEYS)
        .agg(*alias_columns(totals))
    )
    return write_table(
        hourly.join(fences, "series_id").select(*BAR_KEYS, *FENCE_COLUMNS, *totals),
        f"{output_folder}/hours",
    )


def impute_trade_sizes(
    ticks: DataFrame, output_folder: str, k: float = 1.5
) -> DataFrame:
    """Impute the sizes that ``screen_trade_sizes`` would quarantine, for analyses that need every trade.

    Writes ``fences``, then writes and returns the deduplicated ``trades`` with ``is_outlier`` and
    ``repaired_quantity``. The latter replaces outliers and missing sizes by time-based interpolation, and is null
    before an instrument's first valid size.
    """
    trades = ticks.select("tick_id", *BAR_KEYS, "quantity").distinct()
    trades = write_table(trades, new_work_folder(ticks.sparkSession, "trades"))
    fences = write_table(
        distributed_iqr_fences(trades, "quantity", k), f"{output_folder}/fences"
    )
    is_outlier = is_outside_fences("quantity")
    outlier_cols = {
        "is_outlier": is_outlier,
        "repaired_quantity": when(~is_outlier, col("quantity").cast("double")),
    }
    masked = skew_join(trades, fences, KEYS, "n_rows").select(
        *trades.columns, *alias_columns(outlier_cols)
    )
    return write_table(
        interpolate_in_cells(masked, "repaired_quantity", order=TICK_ORDER),
        f"{output_folder}/trades",
    )


def screen_prices(
    ticks: DataFrame, output_folder: str, half_window: int = 5, max_ratio: float = 1.25
) -> DataFrame:
    """Quarantine trades whose price is non-positive or far from the median over ``half_window`` trades on each side.

    Writes and returns the deduplicated trades with finite prices, each with its ``local_median``, partitioned into
    ``trades/outcome=kept`` and ``trades/outcome=quarantined``.
    """
    flagged = flag_bad_prices(
        clean_ticks(ticks, ()), "price", half_window, max_ratio, order=TICK_ORDER
    )
    screened = flagged.withColumn(
        "outcome", when(col("is_misprint"), "quarantined").otherwise("kept")
    )
    return write_table(
        screened.drop("is_misprint"),
        f"{output_folder}/trades",
        partition_by=["outcome"],
    )


def get_valid_trades(ticks: DataFrame, output_folder: str) -> DataFrame:
    """Return the trades that pass ``screen_prices``. A single 10x price error can outweigh all real price moves."""
    return (
        screen_prices(ticks, output_folder)
        .filter("outcome = 'kept'")
        .drop("local_median", "outcome")
    )


def select_lag_orders(
    ticks: DataFrame,
    output_folder: str,
    max_lags: int = 20,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Select the autoregressive lag order for each instrument with enough trades from ``get_valid_trades``.

    Writes the screened ``trades``, then writes and returns ``orders``: the selection criteria up to ``max_lags``.
    """
    trades = get_valid_trades(ticks, output_folder)
    min_rows = max_lags + LagDesign("price", max_lags).min_examples
    blocks = split_into_blocks(
        trades, ["price"], max_lags, KEYS, TICK_ORDER, block_rows, min_rows
    )
    return write_table(
        lag_orders_blocks(blocks, "price", max_lags), f"{output_folder}/orders"
    )


def analyze_random_walk(
    ticks: DataFrame,
    lags: int = 9,
    train_fraction: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run two random walk tests on the prices of each instrument with at least 50 trades.

    ``used_lag``, ``tau`` and ``p_value`` come from the ADF unit-root test. The other results come from an
    autoregression fitted on the first ``train_fraction`` and scored on the remainder: on a random walk its ``mse`` is
    no better than ``no_change_mse``. ``coefficients`` holds the intercept followed by the slopes, starting at lag 1.
    """
    overlap = greatest(stationarity.adf_overlap(), lit(lags))
    blocks = split_into_blocks(
        clean_ticks(ticks, ()),
        ["price"],
        overlap,
        KEYS,
        TICK_ORDER,
        block_rows,
        MIN_TRADES,
    )
    adf_results = stationarity.adf_test_blocks(blocks, "price").drop("n_rows")
    return adf_results.join(
        _backtest(blocks, LagDesign("price", lags), train_fraction), "series_id"
    ).selectExpr(
        "series_id",
        "n_rows AS n_ticks",
        *("used_lag", "tau", "p_value", "n_train", "n_test"),
        "array_prepend(reverse(slopes), intercept) AS coefficients",
        *("mse", "mae", "no_change_mse"),
    )


def analyze_trade_sizes(
    ticks: DataFrame,
    lags: int = 3,
    train_fraction: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Test whether trade sizes help predict prices, for each instrument with at least 50 trades of positive size.

    Compares a model on lagged prices with one that also uses lagged and current log sizes. If sizes are predictive,
    ``mse`` is below ``prices_only_mse``. ``size_slope`` is the coefficient of the current trade's log size.
    """
    blocks, design = _build_price_size_inputs(ticks, lags, block_rows)
    baseline = _backtest(blocks, LagDesign("price", lags), train_fraction).selectExpr(
        "series_id", "mse AS prices_only_mse"
    )
    score_exprs = (
        "n_train",
        "n_test",
        "element_at(slopes, -1) AS size_slope",
        "mse",
        "prices_only_mse",
        "no_change_mse",
    )
    return (
        _backtest(blocks, design, train_fraction)
        .join(baseline, "series_id")
        .selectExpr("series_id", *score_exprs)
    )


def cross_validate_trades(
    ticks: DataFrame,
    lags: int = 9,
    n_folds: int = 10,
    gap: int = 24,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Run walk-forward cross-validation of a price autoregression for each instrument with at least 50 trades.

    A model can score well on one holdout by chance. The folds show whether it beats the no-change baseline throughout.
    """
    blocks = split_into_blocks(
        clean_ticks(ticks, ()),
        ["price"],
        lags,
        KEYS,
        TICK_ORDER,
        block_rows,
        MIN_TRADES,
    )
    return walk_forward_blocks(blocks, LagDesign("price", lags), n_folds, gap)


def compute_trade_term_significance(
    ticks: DataFrame, lags: int = 3, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Test the significance of each price and size term in the ``analyze_trade_sizes`` model, fitted on all trades."""
    return coefficient_tests_blocks(*_build_price_size_inputs(ticks, lags, block_rows))


def _build_price_size_inputs(
    ticks: DataFrame, lags: int, block_rows: int
) -> tuple[Blocks, LagDesign]:
    trades = (
        clean_ticks(ticks).filter("quantity > 0").withColumn("log_size", ln("quantity"))
    )
    design = LagDesign("price", lags, ("log_size",), ("log_size",))
    return (
        split_into_blocks(
            trades, design.columns, lags, KEYS, TICK_ORDER, block_rows, MIN_TRADES
        ),
        design,
    )


def _backtest(blocks: Blocks, design: LagDesign, train_fraction: float) -> DataFrame:
    split_row = floor_fraction(col("n_rows"), train_fraction)
    models = truncate_lineage(fit_blocks(blocks, design, until_row=split_row))
    return models.join(
        score_blocks(blocks, models, design, from_row=split_row).drop("n_rows"),
        "series_id",
    )
