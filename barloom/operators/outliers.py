"""IQR outlier detection: a value is an outlier if it is more than ``k`` interquartile ranges below Q1 or above Q3."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    isnotnull,
    lit,
    percentile,
    percentile_approx,
    when,
)

from barloom.columns import KEYS, ColumnNames
from barloom.functions.windows import unbounded_window
from barloom.operators.grids import interpolate_time
from barloom.operators.quantiles import exact_quantiles
from barloom.operators.reshape import salted_join
from barloom.session import truncate_lineage

FENCE_COLUMNS = ("low_fence", "high_fence")

_QUARTILES = [0.25, 0.75]


def _with_fences(df: DataFrame, k: float) -> DataFrame:
    q1 = expr("_quartiles[0]")
    q3 = expr("_quartiles[1]")
    margin = (q3 - q1) * k
    return df.withColumns(
        {"q1": q1, "q3": q3, "low_fence": q1 - margin, "high_fence": q3 + margin}
    ).drop("_quartiles")


def is_outside_fences(col: str) -> Column:
    """Return whether ``col`` is strictly outside the row's fences; false if the value or the fences are null."""
    return coalesce(~F.col(col).between(*map(F.col, FENCE_COLUMNS)), lit(False))


def iqr_fences(
    df: DataFrame, col: str, k: float = 1.5, keys: ColumnNames = KEYS
) -> DataFrame:
    """Compute exact, linearly interpolated quartiles and IQR fences for each series with a non-null value."""
    quartiles = (
        df.filter(isnotnull(col))
        .groupBy(*keys)
        .agg(percentile(col, _QUARTILES).alias("_quartiles"))
    )
    return _with_fences(quartiles, k)


def distributed_iqr_fences(
    df: DataFrame, col: str, k: float = 1.5, keys: ColumnNames = KEYS
) -> DataFrame:
    """Compute ``iqr_fences`` for series of any size, with ``n_rows`` and ``n_values``.

    All-null series get null quartiles and fences.
    """
    return _with_fences(
        exact_quantiles(df, col, _QUARTILES, keys).withColumnRenamed(
            "quantiles", "_quartiles"
        ),
        k,
    )


def flag_iqr_outliers(
    df: DataFrame, col: str, k: float = 1.5, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Add the series' exact quartiles, its fences and an ``is_outlier`` flag to every row."""
    quartiles = df.withColumn(
        "_quartiles", percentile(col, _QUARTILES).over(unbounded_window(keys, ts))
    )
    return _with_fences(quartiles, k).withColumn("is_outlier", is_outside_fences(col))


def repair_outliers(
    df: DataFrame,
    col: str,
    k: float = 1.5,
    backfill: bool = False,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Add ``is_outlier`` and ``repaired_<col>``, in which outliers and nulls are interpolated in time."""
    repaired_col = f"repaired_{col}"
    flagged = flag_iqr_outliers(df, col, k, keys, ts).drop("q1", "q3", *FENCE_COLUMNS)
    masked = flagged.withColumn(repaired_col, when(~F.col("is_outlier"), F.col(col)))
    return interpolate_time(masked, repaired_col, backfill, keys, ts)


def approx_fence_summary(
    df: DataFrame,
    col: str,
    k: float = 1.5,
    rank_error: float = 0.001,
    keys: ColumnNames = KEYS,
) -> DataFrame:
    """Compute fences from approximate quartiles, with ``n_values`` and the exact ``n_outliers`` outside them.

    This scales to series of any size: quantile sketches merge across tasks and outliers are counted from distinct
    value frequencies, so no series is sorted or collected into a single task.
    """
    values = df.filter(isnotnull(col)).select(*keys, F.col(col).cast("double"))
    approx_quartiles = percentile_approx(col, _QUARTILES, int(1 / rank_error))
    # Sketch results depend on merge order, so materialize the fences to keep them stable across task retries.
    fences = truncate_lineage(
        _with_fences(values.groupBy(*keys).agg(approx_quartiles.alias("_quartiles")), k)
    )
    histogram = values.groupBy(*keys, col).count()
    outlier_count = when(is_outside_fences(col), F.col("count")).otherwise(0)
    return (
        salted_join(histogram, fences, keys, salt_by=col)
        .groupBy(*fences.columns)
        .agg(F.sum("count").alias("n_values"), F.sum(outlier_count).alias("n_outliers"))
    )
