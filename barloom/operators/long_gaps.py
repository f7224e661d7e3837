"""Gap filling for series too large for a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, try_divide

from barloom.columns import KEYS, ColumnNames
from barloom.functions.times import micros_between
from barloom.operators.cells import with_nearest_known


def interpolate_in_cells(
    df: DataFrame, col: str, keys: ColumnNames = KEYS, order: ColumnNames = ("ts",)
) -> DataFrame:
    """Interpolate nulls linearly in time, like ``interpolate_time`` but for series of any size.

    ``order`` must start with the timestamp column and uniquely identify rows within a series. Leading nulls are
    preserved. Trailing nulls, and nulls between two values with the same timestamp, are forward-filled.
    """
    with_neighbors = with_nearest_known(df, col, keys, order)
    ts = order[0]
    before = F.col("_before")
    after = F.col("_after")
    fraction = try_divide(
        micros_between(before[ts], F.col(ts)), micros_between(before[ts], after[ts])
    )
    interpolated = before["_value"] + (after["_value"] - before["_value"]) * fraction
    return with_neighbors.withColumn(
        col, coalesce(col, interpolated, before["_value"])
    ).select(*df.columns)
