"""ARIMA model fitting, forecasting and backtesting."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barloom.columns import PANEL_KEYS, ColumnNames
from barloom.forecasters.price_range import RANGE_ORDER, RANGE_TARGETS, TARGET_KEYS
from barloom.functions.numeric import floor_fraction
from barloom.jobs.studies import (
    forecast_arima_holdout,
    identify_orders,
    report_rolling_origins,
)
from barloom.models import arima
from barloom.models.arima_estimation import Order
from barloom.operators.grids import HOURS, MONTH_ENDS
from barloom.operators.grouped import spread
from barloom.operators.scaling import standardize
from barloom.plans import inputs
from barloom.plans.inputs import MONTHLY
from barloom.session import truncate_lineage, new_work_folder
from barloom.sources.folders import write_table

_ARMA = Order(2, 0, 2)
_MONTHLY_ORDERS = {"level": Order(2, 1, 2), "normalized_change": _ARMA}
# Number of (ACF, PACF) lags to compute for each price.
_STUDIED_LAGS = {"close": (200, 500), "high": (200, 200), "low": (200, 200)}
_HOURLY_TRAIN_SHARE = 0.98
_MONTHLY_TRAIN_SHARE = 0.6
_COEFFICIENTS = ("params[1] AS phi", "params[2] AS theta")


def _fit_high_low_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return arima.fit_arima(
        arima.pack_series(inputs.bars(spark, data_dir), RANGE_TARGETS), RANGE_ORDER
    )


def _load_standardized_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(inputs.bars(spark, data_dir), {"z_score": "close_price"})


def _load_monthly_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize(
        inputs.load_panel_changes(spark, data_dir), {"level": "price"}, **MONTHLY
    )


def _pack_close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    closes = (
        _load_standardized_closes(spark, data_dir)
        .dropna(subset=["z_score"])
        .withColumn("currency", lit("NONE"))
    )
    return arima.pack_series(
        closes, {"close": "z_score"}, HOURS, _HOURLY_TRAIN_SHARE, PANEL_KEYS
    )


def _monthly_grids(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    measures = _load_monthly_measures(spark, data_dir).dropna(subset=[col])
    return arima.pack_series(
        measures, {col: col}, MONTH_ENDS, _MONTHLY_TRAIN_SHARE, **MONTHLY
    )


def _fit_and_summarize_models(
    spark: SparkSession,
    data_dir: str,
    summarize: Callable[[DataFrame, Order, ColumnNames], DataFrame],
) -> DataFrame:
    """Fit and save the hourly and monthly models used by the other plans, then apply ``summarize`` per ARIMA order."""
    bars = inputs.bars(spark, data_dir).withColumn("currency", lit("NONE"))
    grids = {
        RANGE_ORDER: arima.pack_series(bars, RANGE_TARGETS, keys=PANEL_KEYS),
        _ARMA: _pack_close_series(spark, data_dir).unionByName(
            _monthly_grids(spark, data_dir, "normalized_change")
        ),
        _MONTHLY_ORDERS["level"]: _monthly_grids(spark, data_dir, "level"),
    }
    fits = [
        arima.fit_arima(packed, order).withColumn("order", lit(str(order)))
        for order, packed in grids.items()
    ]
    models = write_table(
        reduce(DataFrame.unionByName, fits), new_work_folder(spark, "arima-models")
    )
    summaries = [
        summarize(models.filter(F.col("order") == str(order)), order, PANEL_KEYS)
        for order in grids
    ]
    return reduce(DataFrame.unionByName, summaries).withColumnRenamed(
        "target", "measure"
    )


def high_low_arima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ARIMA(1,1,1) parameters for each instrument's hourly highs and lows."""
    return _fit_high_low_models(spark, data_dir).selectExpr(
        *TARGET_KEYS,
        "n_grid",
        "n_obs",
        *_COEFFICIENTS,
        "params[3] AS sigma2",
        "log_likelihood",
        "converged",
    )


def high_low_arima_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-sample one-step predictions from the high and low models; ``is_tail`` flags the last 2%."""
    is_tail = F.col("position") >= floor_fraction(F.col("n_grid"), _HOURLY_TRAIN_SHARE)
    fitted = arima.arima_fitted(
        _fit_high_low_models(spark, data_dir), RANGE_ORDER
    ).withColumn("is_tail", is_tail)
    return fitted.selectExpr(
        *TARGET_KEYS,
        "ts",
        "actual",
        "is_tail",
        *_COEFFICIENTS,
        "prediction AS fitted",
        "residual",
    )


def high_low_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast highs and lows for the next 24 hours using saved and reloaded models."""
    saved_models = write_table(
        _fit_high_low_models(spark, data_dir), new_work_folder(spark, "arima-models")
    )
    return arima.arima_forecast(saved_models, RANGE_ORDER, steps=25).selectExpr(
        *TARGET_KEYS,
        "step_no",
        "ts",
        "last_known AS last_observed",
        *_COEFFICIENTS,
        "forecast",
    )


def panel_arima_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out and forecast the last 40% of each monthly series, for both levels and normalised changes."""
    measures = _load_monthly_measures(spark, data_dir)
    work_dir = new_work_folder(spark, "panel-arima")
    level_forecasts, change_forecasts = (
        forecast_arima_holdout(
            measures,
            col,
            order,
            MONTH_ENDS,
            _MONTHLY_TRAIN_SHARE,
            f"{work_dir}/{col}",
            **MONTHLY,
        )
        for col, order in _MONTHLY_ORDERS.items()
    )
    return level_forecasts.unionByName(change_forecasts).withColumnsRenamed(
        {"target": "measure", "ts": "month_end"}
    )


def close_arma_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the last 2% of each instrument's standardised hourly closes and forecast them with ARIMA(2,0,2)."""
    closes = _load_standardized_closes(spark, data_dir)
    work_dir = new_work_folder(spark, "close-arma")
    return forecast_arima_holdout(
        closes, "z_score", _ARMA, HOURS, _HOURLY_TRAIN_SHARE, work_dir
    ).drop("target")


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-hour ARIMA(2,0,2) forecasts of the standardised close, refitting hourly on a ten-day window."""
    closes = _load_standardized_closes(spark, data_dir)
    work_dir = new_work_folder(spark, "rolling-origin")
    return report_rolling_origins(closes, "z_score", _ARMA, work_dir)


def identify_arima_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each instrument's close, high and low need differencing, and suggest AR and MA orders."""
    prices = inputs.bars(spark, data_dir).withColumnsRenamed(
        {f"{name}_price": name for name in _STUDIED_LAGS}
    )
    return identify_orders(prices, _STUDIED_LAGS)


def arima_order_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three ARIMA orders by information criteria for each hourly close and monthly series."""
    monthly_grids = (_monthly_grids(spark, data_dir, col) for col in _MONTHLY_ORDERS)
    grids = reduce(
        DataFrame.unionByName, monthly_grids, _pack_close_series(spark, data_dir)
    )
    orders = [RANGE_ORDER, *_MONTHLY_ORDERS.values()]
    packed = truncate_lineage(spread(grids, [*PANEL_KEYS, "target"]))
    return arima.compare_orders(packed, orders, PANEL_KEYS).withColumnRenamed(
        "target", "measure"
    )


def arima_coefficient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard errors, significance tests and 95% intervals for the hourly and monthly ARIMA coefficients."""
    return _fit_and_summarize_models(spark, data_dir, arima.coefficient_table)


def arima_residual_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the hourly and monthly ARIMA residuals for independence, normality and constant variance."""
    return _fit_and_summarize_models(spark, data_dir, arima.residual_checks)


def high_low_arima_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check the high and low model coefficients using standard errors from the observed information matrix."""
    return arima.coefficient_table(
        _fit_high_low_models(spark, data_dir), RANGE_ORDER, observed=True
    )
