"""Model inputs: features, lag matrices, train/test splits, cross-validation folds and forecast horizons."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.columns import BAR_KEYS, PANEL_KEYS
from barloom.forecasters.close import build_close_design
from barloom.forecasters.volume import HOURLY_LAGS
from barloom.functions.times import timestamp
from barloom.jobs.studies import STUDY_LAGS
from barloom.operators import features, horizons, lags, splits
from barloom.operators.ordering import add_row_numbers, tail_per_series
from barloom.operators.scaling import minmax_scale
from barloom.operators.slices import filter_time_range
from barloom.plans import inputs
from barloom.plans.inputs import MONTHLY
from barloom.session import truncate_lineage
from barloom.sources.tables import read_table


def _design_with_current_indicators(n_lags: int) -> lags.LagDesign:
    design = build_close_design(n_lags)
    return replace(design, current=design.others)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar features from each bar's timestamp, with cyclical and one-hot encodings."""
    return features.add_calendar_features(
        inputs.bars(spark, data_dir).select(*BAR_KEYS)
    )


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the volume model's training table: repaired volume and 17 scaled calendar features."""
    return features.build_volume_features(inputs.bars(spark, data_dir))


def future_volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the volume model's calendar features for the next 24 hours, scaled using each instrument's history."""
    bars = inputs.bars(spark, data_dir)
    return features.add_scaled_calendar_features(
        horizons.forecast_horizon(bars), history=bars
    )


def minmax_scale_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale close and volume, fitting only on the training period to avoid leakage from the holdout."""
    bars = inputs.bars(spark, data_dir).withColumn(
        "is_train", col("ts") < timestamp(inputs.HOURLY_HOLDOUT)
    )
    scaled_cols = {"close_scaled": "close_price", "volume_scaled": "volume"}
    return minmax_scale(bars, scaled_cols, learn_on=col("is_train")).select(
        *BAR_KEYS, "is_train", *scaled_cols
    )


def panel_lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build autoregression examples with each monthly price as the label and its nine lags as features."""
    examples = lags.lag_matrix(
        inputs.load_panel(spark, data_dir), "price", 9, **MONTHLY
    )
    return examples.select(*PANEL_KEYS, "price_date", "label", "features")


def close_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the close-change design matrix: 44 features from three lagged bars and the current bar's other columns."""
    history = features.build_close_history(inputs.load_enriched_bars(spark, data_dir))
    return lags.lag_matrix_multi(
        history, _design_with_current_indicators(STUDY_LAGS)
    ).select(*BAR_KEYS, "label", "features")


def next_step_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each instrument's 286 next-hour features from its last 25 rows and an initial estimate of the next bar."""
    history = features.build_close_history(inputs.load_enriched_bars(spark, data_dir))
    recent_history = truncate_lineage(tail_per_series(history, HOURLY_LAGS))
    next_bars = features.seed_next_bar(inputs.bars(spark, data_dir), recent_history)
    forecast_inputs = lags.forecast_frame(
        recent_history, next_bars, _design_with_current_indicators(HOURLY_LAGS)
    )
    return forecast_inputs.selectExpr(*BAR_KEYS, "open_price AS next_open", "features")


def request_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid forecast request into the hourly timestamps of its horizon."""
    requests = read_table(spark, data_dir, "forecast_requests")
    return horizons.build_request_horizons(
        horizons.validate_requests(requests, inputs.bars(spark, data_dir))
    )


def train_test_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bar to train or test, splitting its series by date and at 60%, 80% and 98% of its rows."""
    return (
        add_row_numbers(inputs.bars(spark, data_dir))
        .select(*BAR_KEYS, "row_no")
        .transform(splits.split_by_date, inputs.HOURLY_HOLDOUT, "by_date")
        .transform(splits.split_by_fraction, 0.6, "by_60")
        .transform(splits.split_by_fraction, 0.8, "by_80")
        .transform(splits.split_by_fraction, 0.98, "by_98")
    )


def expanding_year_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ten yearly expanding-window folds for each monthly series, excluding the holdout period."""
    pre_holdout = filter_time_range(
        inputs.load_panel(spark, data_dir), end=inputs.MONTHLY_HOLDOUT, ts="price_date"
    )
    return splits.expanding_year_folds(pre_holdout, **MONTHLY)


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 20 walk-forward folds of 240 bars per instrument, with a 24-bar gap between train and test sets."""
    return splits.time_series_folds(inputs.bars(spark, data_dir))
