"""Statistical tests for model selection: white noise, autocorrelation, unit roots and cointegration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.columns import BAR_KEYS, PANEL_KEYS
from barloom.operators import autocorrelation, regression, stationarity
from barloom.operators.changes import (
    COMPARED_PRICES,
    PRICE_CHANGES,
    difference,
    price_spreads,
)
from barloom.operators.outliers import repair_outliers
from barloom.operators.reshape import melt
from barloom.plans import inputs
from barloom.plans.inputs import MONTHLY

_SIGNIFICANCE_LEVEL = 0.05


def open_close_noise_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the open-minus-close spread for zero mean (t-test) and first-order autocorrelation (Durbin-Watson)."""
    return regression.noise_tests(
        price_spreads(inputs.bars(spark, data_dir)), "open_spread"
    ).selectExpr(
        "series_id",
        "n_values AS n_bars",
        "mean_value AS mean_spread",
        "t_stat",
        "p_value",
        "durbin_watson",
    )


def spread_ljung_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Ljung-Box white noise test on the open-minus-close spread at each lag up to 20."""
    return autocorrelation.ljung_box(
        price_spreads(inputs.bars(spark, data_dir)), ["open_spread"]
    ).drop("measure")


def close_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the close separately on the open, high and low, and test for slope 1 and intercept 0."""
    pairs = melt(
        inputs.bars(spark, data_dir),
        ["series_id", "close_price"],
        COMPARED_PRICES,
        "regressor",
        "price",
    )
    results = regression.ols_coef_test(
        pairs, "close_price", "price", keys=["series_id", "regressor"]
    )
    return results.withColumnRenamed("n_values", "n_bars")


def residual_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF of the residuals from regressing the close separately on the open, high and low."""
    regressions = {
        name: ("close_price", price_col) for name, price_col in COMPARED_PRICES.items()
    }
    residuals = regression.ols_residuals(inputs.bars(spark, data_dir), regressions)
    return autocorrelation.acf(
        residuals, list(regressions), 20, min_range=0
    ).withColumnRenamed("measure", "regressor")


def change_acf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF of close, high and low changes up to lag 200 to help select MA orders."""
    return autocorrelation.acf(
        difference(inputs.bars(spark, data_dir)), list(PRICE_CHANGES), 200
    )


def bar_pacf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PACF of price changes and repaired volume to help select AR orders."""
    prepared = repair_outliers(difference(inputs.bars(spark, data_dir)), "volume")
    measures = prepared.selectExpr(
        *BAR_KEYS, *PRICE_CHANGES, "repaired_volume AS volume"
    )
    return autocorrelation.pacf(
        measures,
        {"close_change": 500, "high_change": 200, "low_change": 200, "volume": 100},
    )


def panel_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ACF and PACF of the volatility-normalised monthly changes."""
    changes = inputs.load_panel_changes(spark, data_dir)
    correlogram = autocorrelation.correlogram(
        changes, {"normalized_change": (200, None)}, **MONTHLY
    )
    return correlogram.select(
        *PANEL_KEYS, "lag_no", "acf", "acf_band", "pacf", "pacf_band"
    )


def bar_unit_root_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run augmented Dickey-Fuller (ADF) tests on each instrument's prices, price changes and volume."""
    level_names = {"close_price": "close", "high_price": "high", "low_price": "low"}
    measures = difference(inputs.bars(spark, data_dir)).withColumnsRenamed(level_names)
    return stationarity.adf_test(
        measures, [*level_names.values(), "volume", *PRICE_CHANGES]
    )


def panel_unit_root_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the levels, changes and volatility-normalised changes of each monthly series for stationarity (ADF)."""
    measures = inputs.load_panel_changes(spark, data_dir).withColumnsRenamed(
        {"price": "level", "price_change": "change"}
    )
    results = stationarity.adf_test(
        measures, ["level", "change", "normalized_change"], **MONTHLY
    )
    return results.withColumn("is_stationary", col("p_value") < _SIGNIFICANCE_LEVEL)


def high_low_cointegration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the high and the low are each cointegrated with the close."""
    pairs = {"high": ("high_price", "close_price"), "low": ("low_price", "close_price")}
    results = stationarity.cointegration_test(inputs.bars(spark, data_dir), pairs)
    return results.withColumnRenamed("measure", "target").drop("n_obs")
