"""Differences, spreads, cumulative sums and smoothing. All are row-based and ignore market closures."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, isnotnull, lag, last, when

from barloom.columns import KEYS, ColumnNames
from barloom.functions.numeric import percent_change
from barloom.functions.windows import ordered_window, expanding_window

PRICE_CHANGES = {
    "close_change": "close_price",
    "high_change": "high_price",
    "low_change": "low_price",
}
COMPARED_PRICES = {"open": "open_price", "high": "high_price", "low": "low_price"}


def difference(
    df: DataFrame,
    cols: Mapping[str, str] = PRICE_CHANGES,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Add the first difference for each ``output: input`` pair in ``cols``. It is null on a series' first row."""
    window = ordered_window(keys, ts)
    return df.withColumns(
        {name: df[col] - lag(col).over(window) for name, col in cols.items()}
    )


def pct_change(
    df: DataFrame,
    col: str,
    name: str = "move_pct",
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Add the percent change from the previous row. Nulls are forward-filled first, so their change is 0."""
    filled = df.withColumn(
        "_known", last(col, ignorenulls=True).over(expanding_window(keys, ts))
    )
    previous = lag("_known").over(ordered_window(keys, ts))
    return filled.withColumn(name, percent_change(F.col("_known"), previous)).drop(
        "_known"
    )


def integrate(
    df: DataFrame,
    col: str,
    initial_col: str,
    name: str,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Invert ``difference``: add the cumulative sum of ``col`` to ``initial_col``, the level before the first change."""
    return df.withColumn(
        name, F.col(initial_col) + F.sum(col).over(expanding_window(keys, ts))
    )


def price_spreads(bars: DataFrame, base_col: str = "close_price") -> DataFrame:
    """Add ``open_spread``, ``high_spread`` and ``low_spread``: each price minus ``base_col``."""
    return bars.withColumns(
        {
            f"{name}_spread": bars[col] - bars[base_col]
            for name, col in COMPARED_PRICES.items()
        }
    )


def moving_average(
    df: DataFrame,
    col: str,
    size: int = 11,
    align: str = "past_center",
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Add ``smoothed``, the moving average over ``size`` rows, and drop rows without a full window.

    ``align`` assigns the mean to the row after the window's center ("past_center"), the center row ("center") or
    the last row ("trailing"). Only "trailing" avoids look-ahead bias.
    """
    rows_before = {
        "past_center": size // 2 + 1,
        "center": size // 2,
        "trailing": size - 1,
    }
    if align not in rows_before:
        raise ValueError(f"align must be one of {sorted(rows_before)}, not {align!r}")
    window = ordered_window(keys, ts).rowsBetween(
        -rows_before[align], size - 1 - rows_before[align]
    )
    mean = when(count(col).over(window) == size, avg(col).over(window))
    return df.withColumn("smoothed", mean).filter(isnotnull("smoothed"))
