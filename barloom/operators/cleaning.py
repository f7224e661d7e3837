"""Type casting, deduplication and imputation that turn raw feed rows into one clean row per series and timestamp."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, expr, isnull, lit, min_by, struct, when
from pyspark.sql.types import StructType

from barloom.columns import (
    BAR_KEYS,
    BAR_VALUES,
    KEYS,
    PRICES,
    ColumnNames,
    alias_columns,
)
from barloom.functions import parsing
from barloom.functions.numeric import all_not_null, finite_or_null
from barloom.functions.windows import unbounded_window


def _replace(
    df: DataFrame, cols: ColumnNames, transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({col: transform(df[col]) for col in cols})


def coerce_numeric(df: DataFrame, cols: ColumnNames = BAR_VALUES) -> DataFrame:
    """Cast columns to finite doubles; unparseable strings, NaN and infinities become null."""
    return df.withColumns({col: finite_or_null(col) for col in cols})


def clean_locale_numbers(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Parse numeric strings that use a decimal comma and non-breaking spaces as thousands separators."""
    return coerce_numeric(_replace(df, cols, parsing.decimal_comma_number), cols)


def clean_quote_columns(
    df: DataFrame, date_col: str, price_cols: ColumnNames, pct_cols: ColumnNames = ()
) -> DataFrame:
    """Parse a month/day/year date, prices with comma thousands separators, and percentages (not divided by 100)."""
    parsed = _replace(df, [date_col], parsing.month_day_year)
    parsed = _replace(parsed, price_cols, parsing.grouped_number)
    parsed = _replace(parsed, pct_cols, parsing.percent_number)
    return coerce_numeric(parsed, [*price_cols, *pct_cols])


def expand_volume_units(df: DataFrame, col: str = "volume") -> DataFrame:
    """Parse a volume column with K (thousands) and M (millions) suffixes."""
    return coerce_numeric(_replace(df, [col], parsing.suffixed_number), [col])


def drop_incomplete(df: DataFrame, subset: ColumnNames = PRICES) -> DataFrame:
    """Drop rows with a null in ``subset``. By default all four prices are required and volume is optional."""
    return df.dropna(subset=list(subset))


def impute_mean(
    df: DataFrame, col: str, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Fill nulls with the mean of the series, and flag the filled rows in ``<col>_filled``."""
    mean = avg(col).over(unbounded_window(keys, ts))
    return df.withColumns(
        {col: coalesce(col, mean), f"{col}_filled": isnull(col) & mean.isNotNull()}
    )


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches by column name, adding a zero-based ``batch_no`` so deduplication can keep the earliest."""
    dfs = [
        batch.withColumn("batch_no", lit(batch_no))
        for batch_no, batch in enumerate(batches)
    ]
    # Union pairwise, because Spark re-analyzes both sides of every union.
    while len(dfs) > 1:
        dfs = [*dfs[2:], dfs[0].unionByName(dfs[1])]
    return dfs[0]


def dedupe_keep_first(
    df: DataFrame, order: str, keys: ColumnNames = BAR_KEYS, **aggs: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row with the lowest value in the ``order`` column.

    ``aggs`` are aggregates over all rows of a key, which add or replace columns. Duplicates are combined before
    the shuffle, so even a heavily skewed key shuffles only one row per task.
    """
    value_cols = [f"`{col}`" for col in df.columns if col not in (*keys, *aggs)]
    if isinstance(df.select(f"`{order}`").schema[0].dataType, StructType):
        # Use a single ``min_by``: each one buffers and shuffles a copy of the sort key, which may contain a full path.
        first_row = min_by(struct(*value_cols), f"`{order}`").alias("_first")
        return (
            df.groupBy(*keys)
            .agg(first_row, *alias_columns(aggs))
            .select(*keys, "_first.*", *aggs)
        )
    first_row = [expr(f"min_by({col}, `{order}`) AS {col}") for col in value_cols]
    return df.groupBy(*keys).agg(*first_row, *alias_columns(aggs))


def first_arrivals(raw_bars: DataFrame, **aggs: Column) -> DataFrame:
    """Return the first downloaded version of each bar, even if incomplete, with invalid numbers set to null."""
    deduplicated = dedupe_keep_first(raw_bars, "bar_id", **aggs)
    return coerce_numeric(
        deduplicated.selectExpr(*BAR_KEYS, "bar_id", *BAR_VALUES, *aggs)
    )


def clean_bars(raw_bars: DataFrame) -> DataFrame:
    """Return one complete bar per series and timestamp. If its first version is incomplete, the bar is dropped."""
    return drop_incomplete(first_arrivals(raw_bars))


def blank_incomplete(bars: DataFrame) -> DataFrame:
    """Null out the values of bars missing a price, keeping the rows as tombstones that suppress later versions."""
    is_complete = all_not_null(PRICES)
    return _replace(bars, BAR_VALUES, lambda value: when(is_complete, value))


def clean_ticks(ticks: DataFrame, carried: ColumnNames = ("quantity",)) -> DataFrame:
    """Drop ticks without a finite price and deduplicate the rest. Redelivered ticks are exact duplicates."""
    valid_ticks = ticks.filter(finite_or_null("price").isNotNull())
    return valid_ticks.select(
        "tick_id", "series_id", "ts", "price", *carried
    ).distinct()
