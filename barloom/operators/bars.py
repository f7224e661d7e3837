"""Aggregate ticks into bars and bars into longer intervals, using partial aggregation before each shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct, trunc, window

from barloom.columns import BAR_VALUES, KEYS, PRICES, ColumnNames
from barloom.operators.reshape import melt

TICK_ORDER = ("ts", "tick_id")


def _ohlcv_aggregates(open_order_col: str, close_order_col: str) -> list[Column]:
    return [
        max_by("close_price", close_order_col).alias("close_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        min_by("open_price", open_order_col).alias("open_price"),
        F.sum("volume").alias("volume"),
    ]


def merge_partial_bars(parts: DataFrame, keys: ColumnNames = KEYS) -> DataFrame:
    """Merge partial bars that share a series and timestamp but were built from different ticks."""
    return parts.groupBy(*keys, "ts").agg(
        *_ohlcv_aggregates("first_tick", "last_tick"),
        F.sum("n_ticks").alias("n_ticks"),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
    )


def partial_bars(
    ticks: DataFrame, interval: str = "1 hour", keys: ColumnNames = KEYS
) -> DataFrame:
    """Build OHLCV bars that retain ``first_tick`` and ``last_tick``, so later ticks can be merged incrementally."""
    sort_key = struct(*TICK_ORDER)
    single_tick_bars = ticks.select(
        *keys,
        window("ts", interval)["start"].alias("ts"),
        *(ticks["price"].alias(price_col) for price_col in PRICES),
        col("quantity").cast("double").alias("volume"),
        lit(1).alias("n_ticks"),
        sort_key.alias("first_tick"),
        sort_key.alias("last_tick"),
    )
    return merge_partial_bars(single_tick_bars, keys)


def ohlcv_bars(
    ticks: DataFrame, interval: str = "1 hour", keys: ColumnNames = KEYS
) -> DataFrame:
    """Build one bar per series and non-empty interval, labeled by its start. ``tick_id`` breaks timestamp ties."""
    return partial_bars(ticks, interval, keys).drop("first_tick", "last_tick")


def roll_up(
    bars: DataFrame,
    intervals: ColumnNames = ("day", "week", "month"),
    keys: ColumnNames = KEYS,
) -> DataFrame:
    """Roll bars up to each ``bar_interval``: day, week (starting Monday), month, quarter or year.

    Longer intervals are built from the daily bars, so the input is aggregated only once.
    """
    daily_bars = bars.groupBy(*keys, col("ts").cast("date").alias("day")).agg(
        *_ohlcv_aggregates("ts", "ts"), count("*").alias("n_bars")
    )
    period_starts = {
        interval: "day" if interval == "day" else trunc("day", interval)
        for interval in intervals
    }
    return (
        melt(
            daily_bars,
            [*keys, "day", *BAR_VALUES, "n_bars"],
            period_starts,
            "bar_interval",
            "period_start",
        )
        .groupBy(*keys, "bar_interval", "period_start")
        .agg(*_ohlcv_aggregates("day", "day"), F.sum("n_bars").alias("n_bars"))
    )
