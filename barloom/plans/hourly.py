"""Hourly bar analysis: indicators, time slices, resampling, price changes and volume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lag

from barloom.columns import BAR_KEYS, BAR_VALUES
from barloom.functions.windows import ordered_window
from barloom.operators import changes, grids, metrics, outliers, profiles, slices
from barloom.operators.bars import roll_up
from barloom.operators.ordering import series_ends
from barloom.operators.similarity import proxy_similarity
from barloom.plans import inputs
from barloom.sources.tables import read_table

# Periods with volume spikes, selected for further analysis.
_SPIKE_PERIODS = [
    ("2025-01-31", "2025-02-13"),
    ("2025-03-20", "2025-03-30"),
    ("2025-06-03", None),
]
_FIRST_SLICE_START = date(2023, 7, 1)


def bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bars with EMA, RSI, ATR and MACD computed over each instrument's full history."""
    return inputs.load_enriched_bars(spark, data_dir)


def first_and_last_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's first five bars and its last bar, which is the forecast origin."""
    return series_ends(inputs.bars(spark, data_dir)).select(
        "series_id", "side", "row_no", "ts", *BAR_VALUES
    )


def roll_up_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly bars into daily, weekly and monthly bars for longer-range charts."""
    return roll_up(inputs.bars(spark, data_dir))


def time_range_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return close and volume for three periods with volume spikes."""
    sliced = slices.slice_time_ranges(inputs.bars(spark, data_dir), _SPIKE_PERIODS)
    return sliced.select(*BAR_KEYS, "slice_no", "close_price", "volume")


def periodic_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five month-long slices, 150 days apart, each with its first Sunday for aligning weekly patterns."""
    sliced = slices.periodic_slices(inputs.bars(spark, data_dir), _FIRST_SLICE_START)
    return sliced.select(
        *BAR_KEYS, "slice_no", "slice_start", "first_sunday", "close_price", "volume"
    )


def price_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed spreads of each bar's open, high and low relative to its close."""
    return changes.price_spreads(inputs.bars(spark, data_dir)).drop(*BAR_VALUES)


def spread_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean error of the open, high and low as estimates of the close."""
    return metrics.spread_error(inputs.bars(spark, data_dir))


def bar_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrend the close, high and low by taking first differences between consecutive bars."""
    previous_ts = lag("ts").over(ordered_window()).alias("previous_ts")
    differenced = changes.difference(inputs.bars(spark, data_dir))
    return differenced.select(*BAR_KEYS, previous_ts, *changes.PRICE_CHANGES).filter(
        "previous_ts IS NOT NULL"
    )


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each instrument to an hourly grid over its time range, with gap rows for missing bars."""
    return grids.resample_to_grid(
        inputs.bars(spark, data_dir), ["close_price", "high_price", "low_price"]
    )


def interpolate_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for every hour, interpolating across market closures and missing bars."""
    grid = grids.resample_to_grid(inputs.bars(spark, data_dir), ["close_price"])
    return grids.interpolate_time(grid, "close_price").withColumnRenamed(
        "is_gap", "is_filled"
    )


def volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose volume is outside their instrument's interquartile range (IQR) fences."""
    flagged = outliers.flag_iqr_outliers(inputs.bars(spark, data_dir), "volume")
    return flagged.filter("is_outlier").select(
        *BAR_KEYS, "volume", *outliers.FENCE_COLUMNS
    )


def repair_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute outlier and missing volumes using time-based interpolation."""
    repaired = outliers.repair_outliers(inputs.bars(spark, data_dir), "volume")
    return repaired.select(*BAR_KEYS, "volume", "is_outlier", "repaired_volume")


def volume_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean repaired volume by year, season, month, weekday and hour."""
    domains = {
        "year": (),
        "season": (),
        "month": profiles.ALL_MONTHS,
        "weekday": profiles.ALL_WEEKDAYS,
        "hour": (),
    }
    profile = profiles.dense_calendar_profile(
        repair_volume_outliers(spark, data_dir), "repaired_volume", domains
    )
    return profile.withColumnRenamed("mean_value", "mean_volume")


def proxy_market_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly price moves to assess whether a more liquid market is a suitable proxy for an instrument."""
    return proxy_similarity(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "instruments")
    )
