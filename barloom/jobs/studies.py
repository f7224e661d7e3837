"""Model selection studies: backtests that compare candidate models for production use."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    first,
    lag,
    least,
    row_number,
    when,
)

from barloom.columns import BAR_KEYS, KEYS, PANEL_KEYS, ColumnNames
from barloom.forecasters.base import Forecaster, create_forecast, train_model
from barloom.forecasters.close import build_close_design
from barloom.forecasters.volume import volume_design
from barloom.functions.times import DateTimeLike
from barloom.functions.windows import ordered_window, expanding_window
from barloom.models import arima, backtest, shared
from barloom.models.arima_estimation import Order
from barloom.models.backtest import Candidate, Cutoffs, WalkForward, holdout
from barloom.models.boosting import BoostingConfig
from barloom.models.least_squares import LinearFit, fit_lines
from barloom.operators.autocorrelation import correlogram
from barloom.operators.changes import difference, integrate
from barloom.operators.features import (
    SCALE_FREE_INDICATORS,
    SCALE_FREE_INPUTS,
    build_close_history,
    add_scale_free_features,
    build_volume_features,
)
from barloom.operators.grids import Grid
from barloom.operators.grouped import spread
from barloom.operators.lags import Examples, LagDesign, lag_matrix_multi
from barloom.operators.metrics import METRICS, mean_over_folds, regression_metrics
from barloom.operators.ordering import last_observation
from barloom.operators.slices import filter_time_range
from barloom.operators.splits import year_start_dates, split_by_date
from barloom.operators.stationarity import MIN_VALUES, adf_test
from barloom.session import new_work_folder
from barloom.sources.folders import write_table


def _predict_no_change(
    examples: Examples, train_sizes: Sequence[int]
) -> Iterator[LinearFit]:
    return (
        LinearFit(0.0, np.zeros(len(examples.design.feature_sources)))
        for _ in train_sizes
    )


# Number of lags used when comparing the close models.
STUDY_LAGS = 3
CLOSE_MODELS = {
    "no_change": Candidate(build_close_design(STUDY_LAGS), _predict_no_change),
    "linear": Candidate(build_close_design(STUDY_LAGS), fit_lines),
    "trees": Candidate(
        build_close_design(STUDY_LAGS, for_trees=True),
        BoostingConfig().fit_folds,
        folds_per_task=10,
    ),
}


def backtest_panel(
    panel: DataFrame,
    col: str,
    lags: int,
    holdout_start: DateTimeLike,
    first_year: int = 2010,
    n_years: int = 10,
) -> DataFrame:
    """Backtest an autoregression on expanding yearly folds before ``holdout_start``, and on the holdout itself."""
    schemes = [
        Cutoffs(
            "cross_validation", year_start_dates(first_year, n_years), end=holdout_start
        ),
        holdout(holdout_start),
    ]
    return backtest.cross_validate(
        panel,
        Candidate(LagDesign(col, lags), fit_lines),
        schemes,
        PANEL_KEYS,
        "price_date",
    )


def backtest_linear_volume(bars: DataFrame, holdout_start: DateTimeLike) -> DataFrame:
    """Backtest a linear model with the volume model's features on walk-forward folds and on the holdout."""
    features = build_volume_features(spread(bars, KEYS))
    return backtest.cross_validate(
        features,
        Candidate(volume_design(), fit_lines),
        [WalkForward(), holdout(holdout_start)],
    )


def predict_close_holdout(
    enriched: DataFrame, model_name: str, holdout_start: DateTimeLike
) -> DataFrame:
    """Predict one-step-ahead close changes over the holdout with one of the ``CLOSE_MODELS``.

    ``predicted_price`` is the close preceding the first prediction plus the cumulative sum of the predicted changes.
    """
    history = build_close_history(spread(enriched, KEYS)).withColumn(
        "before", lag("close_price").over(ordered_window())
    )
    candidates = {model_name: CLOSE_MODELS[model_name]}
    predictions = backtest.predict_folds(
        history, candidates, [holdout(holdout_start)], carried=["before"]
    )
    with_base_price = predictions.withColumn(
        "anchor", first("before").over(expanding_window())
    )
    return integrate(with_base_price, "prediction", "anchor", "predicted_price").select(
        *BAR_KEYS, "n_train", "n_trees", "label", "prediction", "predicted_price"
    )


def score_close_folds(enriched: DataFrame, model_name: str) -> DataFrame:
    """Compute the metrics for one of the ``CLOSE_MODELS`` on each walk-forward fold."""
    history = build_close_history(spread(enriched, KEYS))
    candidates = {model_name: CLOSE_MODELS[model_name]}
    scores = backtest.score_folds(
        backtest.predict_folds(history, candidates, [WalkForward()])
    )
    return scores.select(
        "series_id", "fold_no", "n_train", "test_start", "zero_mse", "n_trees", *METRICS
    )


def report_close_holdout(
    enriched: DataFrame,
    model_name: str,
    holdout_start: DateTimeLike,
    output_folder: str,
) -> DataFrame:
    """Write and return the ``predictions`` from ``predict_close_holdout``; also write per-series ``metrics``."""
    predictions = write_table(
        predict_close_holdout(enriched, model_name, holdout_start),
        f"{output_folder}/predictions",
    )
    write_table(regression_metrics(predictions), f"{output_folder}/metrics")
    return predictions


def report_close_folds(
    enriched: DataFrame, model_name: str, output_folder: str
) -> DataFrame:
    """Write and return the ``folds`` from ``score_close_folds``; also write their per-series means as ``metrics``."""
    fold_scores = write_table(
        score_close_folds(enriched, model_name), f"{output_folder}/folds"
    )
    write_table(mean_over_folds(fold_scores), f"{output_folder}/metrics")
    return fold_scores


def compare_close_models(enriched: DataFrame, holdout_start: DateTimeLike) -> DataFrame:
    """Rank the ``CLOSE_MODELS`` per series by their MSE on the same holdout."""
    scores = backtest.holdout_evaluate(
        build_close_history(spread(enriched, KEYS)), CLOSE_MODELS, holdout_start
    )
    rank = row_number().over(
        Window.partitionBy("series_id").orderBy("mse", "model_name")
    )
    columns = [
        "series_id",
        "model_name",
        "n_train",
        "n_scored AS n_test",
        "zero_mse",
        *METRICS,
    ]
    return scores.selectExpr(*columns).withColumn("model_rank", rank)


def score_shared_close_models(
    enriched: DataFrame, holdout_start: DateTimeLike
) -> DataFrame:
    """Score a linear and a boosted model, each shared by all series, on every series' holdout."""
    features = add_scale_free_features(
        split_by_date(build_close_history(enriched), holdout_start),
        F.col("role") == "train",
    )
    design = LagDesign(
        "change",
        STUDY_LAGS,
        (*SCALE_FREE_INPUTS, *SCALE_FREE_INDICATORS),
        tuple(SCALE_FREE_INPUTS),
    )
    examples = lag_matrix_multi(features, design, ["series_id", "role"]).select(
        *BAR_KEYS, "role", "label", "features", "close_change", "typical_change"
    )
    estimators = {
        "shared_linear": shared.shared_line(),
        "shared_trees": shared.shared_trees(),
    }
    rescaled_prediction = expr("prediction * typical_change")
    predictions = shared.predict_holdout(examples, estimators).withColumn(
        "guess", rescaled_prediction
    )
    scores = regression_metrics(
        predictions, "close_change", "guess", ["series_id", "model_name"]
    )
    return scores.withColumnRenamed("n_scored", "n_test")


def backtest_forecaster(
    forecaster: Forecaster,
    bars: DataFrame,
    origin: DateTimeLike,
    models_dir: str,
    horizon: int = 24,
    unit: str = "h",
) -> DataFrame:
    """Train on the bars before ``origin``, forecast from there, and score against the actual closes.

    Unlike the one-step studies, this scores the full recursive forecast, where each step uses earlier predictions.
    ``no_change_mae`` is the error of a naive baseline that repeats the last known close over the same horizon.
    """
    train_bars = filter_time_range(bars, end=origin)
    forecasts = create_forecast(
        forecaster,
        train_model(forecaster, train_bars, models_dir),
        train_bars,
        horizon,
        unit,
    )
    baseline = last_observation(
        train_bars.selectExpr(*BAR_KEYS, "close_price AS no_change")
    ).drop("ts")
    # Materialize the forecasts so the optimizer knows they are small and cannot push join predicates into their plan.
    materialized = write_table(
        forecasts.select(*BAR_KEYS, "forecast"),
        new_work_folder(bars.sparkSession, "backtest"),
    )
    # Forecasts start after each series' last training bar, so they can only match bars at or after the origin.
    actuals = filter_time_range(bars, start=origin, inclusive="left")
    joined = materialized.join(actuals, list(BAR_KEYS)).join(baseline, "series_id")
    no_change_mae = expr("avg(abs(close_price - no_change))")
    return regression_metrics(
        joined, "close_price", "forecast", no_change_mae=no_change_mae
    ).drop("zero_mse")


def forecast_arima_holdout(
    df: DataFrame,
    col: str,
    order: Order,
    grid: Grid,
    train_fraction: float,
    output_folder: str,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Fit ARIMA on the first ``train_fraction`` of each series' time grid and forecast the remainder.

    The ``models`` and their training ``residuals`` are written to ``output_folder``.
    """
    packed = arima.pack_series(
        df.dropna(subset=[col]), {col: col}, grid, train_fraction, keys, ts
    )
    models = write_table(arima.fit_arima(packed, order), f"{output_folder}/models")
    residuals = arima.arima_fitted(models, order, grid).filter("residual IS NOT NULL")
    write_table(
        residuals.select(*keys, "ts", "actual", "prediction", "residual"),
        f"{output_folder}/residuals",
    )
    return arima.arima_forecast(models, order, grid=grid).select(
        *keys, "target", "ts", "actual", "params", "forecast"
    )


def report_rolling_origins(
    df: DataFrame, col: str, order: Order, output_folder: str, **options
) -> DataFrame:
    """Write and return the ``forecasts`` from ``arima.rolling_origin_backtest``; also write per-series ``metrics``."""
    forecasts = write_table(
        arima.rolling_origin_backtest(df, col, order, **options),
        f"{output_folder}/forecasts",
    )
    write_table(
        regression_metrics(forecasts, "actual", "forecast"), f"{output_folder}/metrics"
    )
    return forecasts


def identify_orders(
    df: DataFrame, lags: Mapping[str, tuple[int, int]], significance: float = 0.05
) -> DataFrame:
    """Suggest an ARIMA order for each series and ``target`` column using the Box-Jenkins method.

    ``diff_order`` is 0 if the ADF test rejects a unit root in the levels (``level_p``), else 1 if it does in the first
    differences (``change_p``). Otherwise all three orders are null. ``ma_order`` and ``ar_order`` count the consecutive
    significant ACF and PACF values, respectively, from lag 1 up to the limits in ``lags`` (see ``correlogram``).
    """
    differenced = difference(df, {f"{col}_1": col for col in lags}).withColumnsRenamed(
        {col: f"{col}_0" for col in lags}
    )
    measure_lags = {
        f"{col}_{diff_order}": lag_counts
        for col, lag_counts in lags.items()
        for diff_order in (0, 1)
    }
    key_cols = {
        "target": expr("left(measure, length(measure) - 2)"),
        "diff_order": expr("int(right(measure, 1))"),
    }

    def get_p_value(diff_order: int) -> Column:
        return F.max(when(F.col("diff_order") == diff_order, F.col("p_value")))

    def count_leading_significant_lags(stat: str) -> Column:
        first_insignificant_lag = F.min(
            when(expr(f"(abs({stat}) > {stat}_band) IS NOT TRUE"), F.col("lag_no"))
        )
        return coalesce(first_insignificant_lag - 1, F.max("lag_no"))

    grouped_tests = (
        adf_test(differenced, list(measure_lags))
        .withColumns(key_cols)
        .groupBy("series_id", "target")
    )
    diff_orders = grouped_tests.agg(
        get_p_value(0).alias("level_p"),
        get_p_value(1).alias("change_p"),
        F.min(when(F.col("p_value") < significance, F.col("diff_order"))).alias(
            "diff_order"
        ),
    )
    correlations = (
        correlogram(differenced, measure_lags)
        .withColumns(key_cols)
        .groupBy("series_id", *key_cols)
    )
    max_acf_lag = coalesce(
        *(when(F.col("target") == col, acf_lags) for col, (acf_lags, _) in lags.items())
    )
    ma_order = least(count_leading_significant_lags("acf"), max_acf_lag)
    arma_orders = correlations.agg(
        count_leading_significant_lags("pacf").alias("ar_order"),
        ma_order.alias("ma_order"),
    )
    bar_counts = (
        df.groupBy("series_id")
        .agg(count("*").alias("n_bars"))
        .filter(F.col("n_bars") > MIN_VALUES)
    )
    order_exprs = [
        f"IF(diff_order IS NULL, NULL, coalesce({name}, 0)) AS {name}"
        for name in ("ar_order", "ma_order")
    ]
    joined = bar_counts.join(diff_orders, "series_id").join(
        arma_orders, ["series_id", *key_cols], "left"
    )
    return joined.selectExpr(
        "series_id",
        "target",
        "n_bars",
        "level_p",
        "change_p",
        "diff_order",
        *order_exprs,
    )
