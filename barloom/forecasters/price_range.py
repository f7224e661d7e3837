"""High and low price forecasting, with a separate ARIMA model for each."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, map_from_entries, struct

from barloom.columns import BAR_KEYS
from barloom.forecasters.base import TableForecaster
from barloom.models.arima import arima_forecast, fit_arima, pack_series
from barloom.models.arima_estimation import Order
from barloom.operators.grids import HOURS

RANGE_TARGETS = {"high": "high_price", "low": "low_price"}
RANGE_ORDER = Order(1, 1, 1)
TARGET_KEYS = ("series_id", "target")


@dataclass(frozen=True)
class PriceRangeForecaster(TableForecaster):
    """Forecasts the targets "high" and "low" independently, so they may cross.

    Only parameters are saved. The model state is recomputed at prediction time by filtering the input bars.
    """

    order: Order = RANGE_ORDER

    model_columns = "params array<double>, log_likelihood double, converged boolean"

    def fit(self, bars: DataFrame) -> DataFrame:
        fitted = fit_arima(pack_series(bars, RANGE_TARGETS), self.order, keep_all=True)
        return fitted.select(*TARGET_KEYS, "params", "log_likelihood", "converged")

    def predict(
        self, model: DataFrame, bars: DataFrame, horizon: DataFrame
    ) -> DataFrame:
        """Assign each timestamp in the hourly ``horizon`` the forecast for the grid hour that contains it."""
        horizon_ends = horizon.groupBy("series_id").agg(
            HOURS.number(F.max("ts")).alias("horizon_end")
        )
        params_by_target = map_from_entries(
            collect_list(struct("target", "params"))
        ).alias("params")
        series_params = (
            model.filter(col("target").isin(*RANGE_TARGETS))
            .groupBy("series_id")
            .agg(params_by_target)
        )
        packed = pack_series(bars, RANGE_TARGETS).join(
            series_params.join(horizon_ends, "series_id"), "series_id"
        )
        fitted = packed.withColumn("params", expr("params[target]"))
        n_steps = expr(f"(horizon_end - origin) DIV {HOURS.step} + 1 - known_until")
        grid_offset = expr(f"pmod(horizon_end - origin, {HOURS.step})")
        forecast_ts = HOURS.time_at(col("origin") + grid_offset, col("position"))
        forecasts = arima_forecast(fitted, self.order, n_steps).select(
            *TARGET_KEYS, forecast_ts.alias("ts"), "forecast"
        )
        return horizon.join(forecasts, list(BAR_KEYS))
