"""Row numbering, head and tail selection, and top-N ranking per series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    count,
    desc,
    desc_nulls_last,
    isnotnull,
    least,
    lit,
    max_by,
    row_number,
)

from barloom.columns import KEYS, ColumnNames, alias_columns
from barloom.functions.windows import ordered_window, unbounded_window
from barloom.operators.reshape import melt


def add_row_numbers(
    df: DataFrame, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Add ``row_no``, the zero-based position in the series, and ``n_rows``, the series' row count."""
    position = row_number().over(ordered_window(keys, ts)).cast("long") - 1
    return df.withColumns(
        {"row_no": position, "n_rows": count("*").over(unbounded_window(keys, ts))}
    )


def sort_by_time(df: DataFrame, keys: ColumnNames = KEYS, ts: str = "ts") -> DataFrame:
    """Sort by series and time. The result is range-partitioned, so a long series spans several partitions."""
    return df.orderBy(*keys, ts)


def _limit_per_series(
    df: DataFrame, n: int, keys: ColumnNames, order: Column
) -> DataFrame:
    ranked = df.withColumn(
        "_rank", row_number().over(Window.partitionBy(*keys).orderBy(order))
    )
    return ranked.filter(F.col("_rank") <= n).drop("_rank")


def head_per_series(
    df: DataFrame, n: int = 5, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Return the first ``n`` rows of each series. Spark applies the limit in each task before the shuffle."""
    return _limit_per_series(df, n, keys, asc(ts))


def tail_per_series(
    df: DataFrame, n: int = 5, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Return the last ``n`` rows of each series."""
    return _limit_per_series(df, n, keys, desc(ts))


def last_observation(
    df: DataFrame,
    keys: ColumnNames = KEYS,
    ts: Column | str = "ts",
    **aggregates: Column
) -> DataFrame:
    """Return the latest row of each series, without filling its nulls from earlier rows.

    ``aggregates`` are computed over all rows of the series and added as columns.
    """
    latest = {col: max_by(col, ts) for col in df.columns if col not in keys}
    return df.groupBy(*keys).agg(*alias_columns(latest | aggregates))


def series_ends(
    df: DataFrame, n: int = 5, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Return the first ``n`` rows (``side`` "head") and the last row ("last") of each series, with ``row_no``."""
    head = add_row_numbers(head_per_series(df, n, keys, ts), keys, ts).drop("n_rows")
    last = last_observation(df, keys, ts, row_no=count("*") - 1)
    return head.withColumn("side", lit("head")).unionByName(
        last.withColumn("side", lit("last"))
    )


def _rank_swings(
    df: DataFrame, col: str, n: int, keys: ColumnNames, ts: str
) -> DataFrame:
    series_window = Window.partitionBy(*keys)
    ranks = {
        "_largest": row_number().over(series_window.orderBy(desc_nulls_last(col), ts)),
        "_smallest": row_number().over(series_window.orderBy(asc_nulls_last(col), ts)),
    }
    return df.withColumns(ranks).withColumn(
        "is_swing", isnotnull(col) & (least(*ranks) <= n)
    )


def flag_swings(
    df: DataFrame, col: str, n: int = 10, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Add ``is_swing``: whether the row is one of its series' ``top_swings``."""
    return _rank_swings(df, col, n, keys, ts).drop("_largest", "_smallest")


def top_swings(
    df: DataFrame, col: str, n: int = 10, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Return the ``n`` largest and ``n`` smallest non-null values of each series, with ``side`` and ``swing_rank``.

    Ties are broken by earliest timestamp. In a short series, a row can appear on both sides.
    """
    swings = _rank_swings(df, col, n, keys, ts).filter("is_swing")
    sides = {"largest": "_largest", "smallest": "_smallest"}
    return melt(swings, df.columns, sides, "side", "swing_rank").filter(
        F.col("swing_rank") <= n
    )
