"""Numeric expressions that return null for undefined results instead of an error, NaN or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    expr,
    floor,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from barloom.columns import ColumnNames

# A range or standard deviation below this is treated as floating-point noise.
EPSILON = 1e-9


def finite_or_null(col: str) -> Column:
    """Cast to double, returning null for malformed text, NaN and infinities. Spark orders NaN above infinity."""
    cast_expr = f"try_cast(`{col}` AS double)"
    return expr(f"IF(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)")


def all_not_null(cols: ColumnNames) -> Column:
    """Return true where all of the columns are non-null."""
    return expr(" AND ".join(f"`{col}` IS NOT NULL" for col in cols))


def percent_change(value: Column, previous: Column) -> Column:
    """Return the percent change from ``previous`` to ``value``, or null if ``previous`` is zero."""
    return 100 * (try_divide(value, previous) - 1)


def floor_fraction(count: Column, fraction: float) -> Column:
    """Compute ``floor(count * fraction)`` in decimal arithmetic, so that 29% of 100 rows is exactly 29 rows."""
    return floor(count * lit(str(fraction)).cast("decimal(10,9)")).cast("long")


def is_non_constant(col: str, min_range: float = 0.0) -> Column:
    """Aggregate function: return whether the column's range is nonzero and at least ``min_range``.

    Variance is unreliable here: merging the partial moments of a constant column leaves it slightly above zero.
    """
    value_range = F.max(col) - F.min(col)
    return value_range >= min_range if min_range else value_range > 0


def correlation(x: str, y: str, min_range: float = 0.0) -> Column:
    """Aggregate function: return the Pearson correlation.

    Returns null if either column is constant, where ``corr`` would fail in ANSI mode.
    """
    pearson_r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        is_non_constant(x, min_range) & is_non_constant(y, min_range), pearson_r
    )
