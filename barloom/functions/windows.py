"""Per-series window specs. They share partitioning and ordering, so Spark needs only one shuffle and one sort."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import expr

from barloom.columns import KEYS, ColumnNames


def ordered_window(keys: ColumnNames = KEYS, ts: str = "ts") -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``ts`` ascending."""
    return Window.partitionBy(*keys).orderBy(ts)


def expanding_window(keys: ColumnNames = KEYS, ts: str = "ts") -> WindowSpec:
    """Return a window over the current row and all preceding rows of its series."""
    return ordered_window(keys, ts).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def unbounded_window(keys: ColumnNames = KEYS, ts: str = "ts") -> WindowSpec:
    """Return a window over all rows of the series. The fixed order also makes floating-point sums deterministic."""
    return ordered_window(keys, ts).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def next_non_null(col: str) -> Column:
    """Window function: return the next non-null value, in linear time and without a second sort."""
    return expr(f"lead(`{col}`) IGNORE NULLS")
