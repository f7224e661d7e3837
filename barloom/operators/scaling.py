"""Per-series scaling and normalization."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, stddev_samp, trunc, try_divide, when

from barloom.columns import KEYS, ColumnNames, alias_columns
from barloom.functions.numeric import EPSILON
from barloom.functions.windows import unbounded_window


def standardize(
    df: DataFrame, cols: Mapping[str, str], keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Add a z-score for each ``name: column``, using the sample standard deviation; null for a constant series."""
    window = unbounded_window(keys, ts)

    def z_score(col: str) -> Column:
        return try_divide(
            df[col] - avg(col).over(window), stddev_samp(col).over(window)
        )

    return df.withColumns({name: z_score(col) for name, col in cols.items()})


def _bounds(cols: ColumnNames, learn_on: Column | None) -> dict[str, Column]:
    train_values = {
        col: F.col(col) if learn_on is None else when(learn_on, F.col(col))
        for col in cols
    }
    min_aggs = {f"min_{col}": F.min(value) for col, value in train_values.items()}
    return min_aggs | {
        f"max_{col}": F.max(value) for col, value in train_values.items()
    }


def minmax_stats(
    df: DataFrame, cols: ColumnNames, keys: ColumnNames = KEYS
) -> DataFrame:
    """Compute ``min_<col>`` and ``max_<col>`` per series, for scaling other rows with ``minmax_scale``."""
    return df.groupBy(*keys).agg(*alias_columns(_bounds(cols, None)))


def minmax_scale(
    df: DataFrame,
    cols: Mapping[str, str],
    learn_on: Column | None = None,
    stats: DataFrame | None = None,
    min_range: float = 0.0,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Add ``(x - min) / (max - min)`` for each ``name: column``; 0 if the range is zero or below ``min_range``.

    The bounds come from ``stats`` if given, or are fitted per series on the rows matching ``learn_on`` (all by default).
    Other rows are scaled without clipping. A series with no values to fit on yields nulls.
    """

    def scale_column(col: str) -> Column:
        offset_sql = f"(`{col}` - `min_{col}`)"
        range_sql = f"(`max_{col}` - `min_{col}`)"
        return expr(
            f"CASE WHEN {range_sql} > 0 AND {range_sql} >= {min_range}D THEN {offset_sql} / {range_sql}"
            f" WHEN {offset_sql} IS NOT NULL THEN 0D END"
        )

    bounds = _bounds(list(cols.values()), learn_on)
    if stats is None:
        window = unbounded_window(keys, ts)
        with_bounds_df = df.withColumns(
            {name: bound.over(window) for name, bound in bounds.items()}
        )
    else:
        with_bounds_df = df.join(stats.select(*keys, *bounds), list(keys), "left")
    return with_bounds_df.withColumns(
        {name: scale_column(col) for name, col in cols.items()}
    ).drop(*bounds)


def normalize_by_volatility(
    df: DataFrame,
    col: str,
    name: str = "normalized_change",
    period: str = "year",
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Divide ``col`` by ``<period>_sd``, its sample standard deviation in the same year, quarter, month or week."""
    stddev_col = f"{period}_sd"
    return (
        df.withColumn("_period", trunc(F.col(ts).cast("date"), period))
        .withColumn(
            stddev_col, stddev_samp(col).over(unbounded_window([*keys, "_period"], ts))
        )
        .withColumn(
            name, when(F.col(stddev_col) >= EPSILON, try_divide(col, stddev_col))
        )
        .drop("_period")
    )
