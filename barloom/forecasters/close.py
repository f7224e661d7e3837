"""Close price forecasting based on high, low and volume forecasts."""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, expr, isnull, lag, lit, when

from barloom.columns import BAR_KEYS, INDICATORS, KEYS
from barloom.forecasters.base import TableForecaster
from barloom.forecasters.price_range import RANGE_TARGETS, PriceRangeForecaster
from barloom.forecasters.volume import HOURLY_LAGS, roll_forward, volume_design
from barloom.functions.windows import ordered_window, expanding_window, unbounded_window
from barloom.models.boosting import BoostingConfig
from barloom.models.trees import GBT_SCHEMA, fit_gbt, restore_trees
from barloom.operators.changes import difference, integrate
from barloom.operators.features import (
    BAR_INPUTS,
    build_close_history,
    is_usable,
    add_scaled_calendar_features,
    filter_usable_bars,
)
from barloom.operators.grouped import Results, Series, apply_with_settings, spread
from barloom.operators.horizons import align_forecasts
from barloom.operators.indicators import STATE_COLUMN, with_final_state
from barloom.operators.lags import LagDesign
from barloom.operators.outliers import repair_outliers
from barloom.operators.running_averages import CLOSE, STANDARD_WINDOWS
from barloom.session import truncate_lineage

_PRICE_LEVELS = ("high_price", "low_price", "open_price", "ema20")


class _OpenRelativeDesign(LagDesign):
    """Expresses each sample's other price-level features relative to its current open.

    A tree split compares one feature with a fixed threshold, so with absolute levels it cannot capture the distance
    between the high and the open, or extrapolate to prices outside the training range.
    """

    @cached_property
    def _places(self) -> tuple[np.ndarray, int]:
        sources = np.array(self.feature_sources)
        open_idx = int(np.flatnonzero(sources == "open_price")[-1])
        return (
            np.setdiff1d(np.flatnonzero(np.isin(sources, _PRICE_LEVELS)), open_idx),
            open_idx,
        )

    @cached_property
    def _levels(self) -> frozenset[int]:
        return frozenset(self._places[0].tolist())

    def features(self, matrix: np.ndarray) -> np.ndarray:
        features, (level_indices, open_idx) = super().features(matrix), self._places
        features[:, level_indices] -= features[:, [open_idx]]
        return features

    def features_of(self, matrix: np.ndarray, row_idx: int) -> np.ndarray:
        features, (level_indices, open_idx) = (
            super().features_of(matrix, row_idx),
            self._places,
        )
        features[level_indices] -= features[open_idx]
        return features

    def feature(self, matrix: np.ndarray, feature_idx: int) -> np.ndarray:
        values = super().feature(matrix, feature_idx)
        return (
            values - super().feature(matrix, self._places[1])
            if feature_idx in self._levels
            else values
        )

    def origins(self) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = super().origins()
        columns[self._places[0]] = -1
        return rows, columns


def build_close_design(lags: int, for_trees: bool = False) -> LagDesign:
    """Build the lag design for predicting the change in close price.

    Features are the previous rows of ``build_close_history`` and the current bar's high, low, open and volume.
    The current bar's indicators are excluded: they are computed from the close, so they would leak the label.
    """
    design_cls = _OpenRelativeDesign if for_trees else LagDesign
    return design_cls("close_change", lags, (*BAR_INPUTS, *INDICATORS), BAR_INPUTS)


@dataclass(frozen=True)
class CloseForecaster(TableForecaster):
    """Trains four models per series on enriched bars: ARIMA for "high" and "low", GBTs for "volume" and "close".

    Forecasting is recursive: each bar opens at the previous close, takes its high, low and volume from their forecasts
    and its close from the predicted change, then updates the indicators. The change is unbounded, so over a long
    horizon the close can drift outside the high-low range.
    """

    lags: int = HOURLY_LAGS
    boosting: BoostingConfig = BoostingConfig()

    model_columns = f"model_kind string, trained_until timestamp_ntz, {PriceRangeForecaster.model_columns}, {GBT_SCHEMA}"

    @property
    def min_rows(self) -> int:
        """Minimum usable bars per series, so the GBT validation split (the last 20%) has at least one sample."""
        return 5 * self.lags + 1

    @property
    def designs(self) -> dict[str, LagDesign]:
        """Lag designs for the "volume" and "close" GBT models."""
        volume = replace(volume_design(self.lags), target="repaired_volume")
        return {
            "volume": volume,
            "close": build_close_design(self.lags, for_trees=True),
        }

    def fit(self, bars: DataFrame) -> DataFrame:
        # Outlier bounds and calendar scaling ranges use all bars, although the models train only on usable bars.
        imputed_bars = repair_outliers(spread(bars, KEYS), "volume", backfill=True)
        histories = {
            "volume": filter_usable_bars(add_scaled_calendar_features(imputed_bars)),
            "close": build_close_history(spread(bars, KEYS)),
        }
        models = (
            PriceRangeForecaster()
            .fit(filter_usable_bars(bars))
            .withColumn("model_kind", lit("arima"))
        )
        for target, design in self.designs.items():
            gbt_models = fit_gbt(histories[target], design, self.boosting).drop(
                "n_rows"
            )
            tagged_models = gbt_models.withColumns(
                {"target": lit(target), "model_kind": lit("trees")}
            )
            models = models.unionByName(tagged_models, allowMissingColumns=True)
        series_stats = bars.groupBy(*KEYS).agg(
            count_if(is_usable()).alias("n_rows"), F.max("ts").alias("trained_until")
        )
        return models.join(
            series_stats.filter(F.col("n_rows") >= self.min_rows), "series_id"
        )

    def predict(
        self, model: DataFrame, bars: DataFrame, horizon: DataFrame
    ) -> DataFrame:
        """Return the close ``forecast``, ``close_change``, ``last_close`` and the other forecasts for each bar.

        Each series needs ``lags`` usable bars. The bars are scanned three times: for the price range forecast, the
        calendar features and the remaining inputs.
        """
        horizon = truncate_lineage(horizon)
        # Keep the range models on their training grid and pass them every bar on it, including those without volume.
        post_warmup_bars = bars.withColumn(
            "_begun", bool_or(is_usable()).over(expanding_window())
        ).filter("_begun")
        future_rows = align_forecasts(
            horizon,
            PriceRangeForecaster().predict(model, post_warmup_bars, horizon),
            RANGE_TARGETS,
        )
        changes = self._roll_out(
            self._latest_and_future(bars, future_rows),
            model.filter("model_kind = 'trees'"),
        )
        open_forecast = when(
            expr("step_no > 1"), lag("forecast").over(ordered_window())
        ).otherwise(F.col("last_close"))
        return integrate(changes, "close_change", "last_close", "forecast").withColumn(
            "open_forecast", open_forecast
        )

    def _latest_and_future(self, bars: DataFrame, future_rows: DataFrame) -> DataFrame:
        """Return the last ``lags`` usable bars and the future rows, with both designs' columns and the indicator state.

        Each window operation copies entire rows, so wide columns are added last and calendar features after filtering.
        """
        is_historical = isnull("step_no")
        rows = difference(
            bars.unionByName(future_rows, allowMissingColumns=True),
            {"close_change": "close_price"},
        )
        n_usable = count_if(is_usable())
        rows = rows.withColumn(
            "_n_later",
            n_usable.over(unbounded_window()) - n_usable.over(expanding_window()),
        )
        rows = with_final_state(repair_outliers(rows, "volume", backfill=True))
        inference_rows = rows.filter(
            ~is_historical | is_usable() & (F.col("_n_later") < self.lags)
        )
        input_cols = [col for design in self.designs.values() for col in design.columns]
        return add_scaled_calendar_features(inference_rows, history=bars).select(
            *BAR_KEYS, "step_no", STATE_COLUMN, *input_cols
        )

    def _roll_out(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        """Forecast the future rows of each series recursively, feeding each prediction into the next step."""
        lags = self.lags
        designs = self.designs
        close_design = self.designs["close"]
        open_idx, volume_idx, *indicator_indices = map(
            close_design.columns.index, ("open_price", "volume", *INDICATORS)
        )
        passthrough_cols = {
            "step_no": "step_no",
            "ts": "ts",
            "high_forecast": "high_price",
            "low_forecast": "low_price",
        }

        def forecast_series(series: Series, model_rows: list[dict]) -> Results:
            if not lags == np.isnan(series["step_no"]).sum() < len(series["ts"]):
                return
            gbt_models = {
                row["target"]: restore_trees(row, designs[row["target"]])
                for row in model_rows
            }
            matrix = close_design.matrix(series)
            state = series[STATE_COLUMN][0]
            matrix[lags:, volume_idx] = roll_forward(
                gbt_models["volume"], designs["volume"], series
            )
            for row_idx in range(lags, len(matrix)):
                matrix[row_idx, open_idx] = state[CLOSE]
                matrix[row_idx, 0] = gbt_models["close"].predict_one(
                    close_design.features_of(matrix, row_idx)
                )
                prices = (
                    state[CLOSE] + matrix[row_idx, 0],
                    series["high_price"][row_idx],
                    series["low_price"][row_idx],
                )
                (state,) = STANDARD_WINDOWS.advance(state, np.array([prices]))
                matrix[row_idx, indicator_indices] = np.ravel(
                    STANDARD_WINDOWS.indicators(state[None])
                )
            yield {
                **{name: series[col][lags:] for name, col in passthrough_cols.items()},
                "last_close": series[STATE_COLUMN][0][CLOSE],
                "volume_forecast": matrix[lags:, volume_idx],
                "close_change": close_design.labels(matrix),
            }

        output_schema = (
            "step_no int, ts timestamp_ntz, last_close double, high_forecast double, low_forecast double,"
            " volume_forecast double, close_change double"
        )
        return apply_with_settings(
            rows, models, forecast_series, output_schema, KEYS, "ts"
        )
