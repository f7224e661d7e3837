"""Window functions for series too large for a single task.

Rows are range-partitioned into equally sized cells, and the window is evaluated within each cell. Only a few boundary
rows per cell are shuffled to a single task per series, to resolve values across cells. ``order`` must be unique within
a series.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    spark_partition_id,
    struct,
    when,
)

from barloom.columns import KEYS, ColumnNames, alias_columns
from barloom.functions.windows import next_non_null
from barloom.session import new_work_folder
from barloom.sources.folders import write_table

# Target rows per task. Each task sorts its rows, which take many times more space in memory than in a shuffle.
_TASK_ROWS = 125_000


def with_nearest_known(
    df: DataFrame, col: str, keys: ColumnNames, order: ColumnNames
) -> DataFrame:
    """Add ``_before``, the last non-null ``col`` at or before each row, and ``_after``, the first non-null after it.

    Both are structs of the ``order`` columns and ``_value``. Each cell is joined to the nearest non-null values outside
    it, skipping any number of all-null cells.
    """
    observation = when(isnotnull(col), struct(*order, F.col(col).alias("_value")))
    cells = _partition_into_cells(df, keys, order).withColumn("_known", observation)
    cell_keys = [*keys, "_cell"]
    series_window = Window.partitionBy(*keys).orderBy("_cell")
    cell_window = Window.partitionBy(*cell_keys).orderBy(*order)
    bounds = cells.groupBy(*cell_keys).agg(
        F.min("_known").alias("_first"), F.max("_known").alias("_last")
    )
    fallbacks = {
        "_before": last("_last", ignorenulls=True).over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "_after": next_non_null("_first").over(series_window),
    }
    nearest = {
        "_before": coalesce(
            last("_known", ignorenulls=True).over(cell_window), "_before"
        ),
        "_after": coalesce(next_non_null("_known").over(cell_window), "_after"),
    }
    return cells.join(
        bounds.select(*cell_keys, *alias_columns(fallbacks)), cell_keys
    ).select(*df.columns, *alias_columns(nearest))


def apply_rolling_in_cells(
    df: DataFrame,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    reach: int,
    keys: ColumnNames = KEYS,
    order: ColumnNames = ("ts",),
) -> DataFrame:
    """Add window ``columns`` over each full series. They may read at most ``reach`` preceding and following rows.

    This supports lags, differences and moving averages. Rows whose frame fits inside their cell are computed locally.
    The rest are computed over the rows near cell boundaries, which contain their full frames.
    """
    if reach < 1:
        raise ValueError(f"A window must reach at least one row, not {reach}")
    cell_window, series_window = (
        Window.partitionBy(*cols).orderBy(*order) for cols in ([*keys, "_cell"], keys)
    )

    def is_near_boundary(n_rows: int) -> Column:
        return isnull(lag("_cell", n_rows).over(cell_window)) | isnull(
            lead("_cell", n_rows).over(cell_window)
        )

    cells = _partition_into_cells(df, keys, order)
    n_tasks = max(
        math.ceil(cells.count() / _TASK_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = cells.repartition(n_tasks, *keys, "_cell")
    flagged = repartitioned.withColumns(
        {"_leaves": is_near_boundary(reach), "_is_reached": is_near_boundary(2 * reach)}
    )
    interior_rows = flagged.withColumns(dict(columns(cell_window))).filter(
        "NOT _leaves"
    )
    boundary_rows = (
        flagged.filter("_is_reached")
        .withColumns(dict(columns(series_window)))
        .filter("_leaves")
    )
    return interior_rows.unionByName(boundary_rows).drop(
        "_cell", "_leaves", "_is_reached"
    )


def _partition_into_cells(
    df: DataFrame, keys: ColumnNames, order: ColumnNames
) -> DataFrame:
    # Range bounds are sampled, so every pass must read the same materialized cells.
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_cell", spark_partition_id()
    )
    return write_table(partitioned, new_work_folder(df.sparkSession, "cells"))
