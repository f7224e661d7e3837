"""Linear autoregression on levels: a minimal forecaster that also serves as a template for custom ones."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_append, expr, lit, size

from barloom.columns import BAR_KEYS
from barloom.forecasters.base import TableForecaster
from barloom.models.linear import LINEAR_MODEL_SCHEMA, fit_ar, linear_prediction
from barloom.operators.ordering import tail_per_series


@dataclass(frozen=True)
class AutoregressionForecaster(TableForecaster):
    """Recursively predicts ``col`` from its latest ``lags`` values, including earlier forecasts."""

    col: str = "close_price"
    lags: int = 9

    model_columns = LINEAR_MODEL_SCHEMA

    def fit(self, bars: DataFrame) -> DataFrame:
        return fit_ar(bars, self.col, self.lags).withColumn("target", lit(self.col))

    def predict(
        self, model: DataFrame, bars: DataFrame, horizon: DataFrame
    ) -> DataFrame:
        def append_prediction(acc: Column, _step: Column) -> Column:
            return array_append(
                acc, linear_prediction(F.slice(acc, -self.lags, self.lags))
            )

        values = bars.select(*BAR_KEYS, F.col(self.col).alias("value")).dropna()
        latest_values = (
            tail_per_series(values, self.lags)
            .groupBy("series_id")
            .agg(expr("sort_array(collect_list(struct(ts, value))).value AS latest"))
            .filter(size("latest") == self.lags)
        )
        steps = horizon.groupBy("series_id").agg(
            expr("sort_array(collect_list(struct(step_no, ts))) AS steps")
        )
        forecasts = F.slice(
            aggregate("steps", "latest", append_prediction),
            self.lags + 1,
            size("steps"),
        )
        return (
            model.join(latest_values, "series_id")
            .join(steps, "series_id")
            .withColumn("forecast", forecasts)
            .selectExpr("series_id", "n_train", "inline(arrays_zip(steps, forecast))")
            .select("series_id", "steps.step_no", "steps.ts", "n_train", "forecast")
        )
