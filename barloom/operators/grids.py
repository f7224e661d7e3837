"""Resampling to regular time grids and interpolation of gaps."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    expr,
    isnotnull,
    last,
    last_day,
    lead,
    lit,
    month,
    pmod,
    when,
    year,
)

from barloom.columns import KEYS, ColumnNames
from barloom.functions.times import MICROS_PER_HOUR, epoch_micros, timestamp
from barloom.functions.windows import (
    ordered_window,
    next_non_null,
    expanding_window,
    unbounded_window,
)

# Gaps are filled in chunks of this many grid points, so that a mistyped year cannot produce a huge array.
_CHUNK_SIZE = 4096


class Grid(ABC):
    """A regular time grid. Each series' grid starts at its ``origin``, which has position 0.

    Timestamps are encoded as integer ordinals, with grid points ``step`` apart. Everything else is integer arithmetic,
    which is much faster in Spark than calendar arithmetic.
    """

    step: int

    @abstractmethod
    def number(self, ts: Column) -> Column:
        """Convert a timestamp to its ordinal."""

    @abstractmethod
    def time(self, ordinal: Column) -> Column:
        """Convert the ordinal of a grid point to its timestamp."""

    @abstractmethod
    def origin(self, first_ordinal: Column) -> Column:
        """Return the ordinal of the first grid point of a series that starts at ``first_ordinal``."""

    def time_at(self, origin: Column, position: Column) -> Column:
        """Return the timestamp at a grid position."""
        return self.time(origin + position * self.step)


class HourlyGrid(Grid):
    """An hourly grid starting at a series' first timestamp, which need not be on the hour."""

    step = MICROS_PER_HOUR

    def number(self, ts: Column) -> Column:
        return epoch_micros(ts)

    def time(self, ordinal: Column) -> Column:
        return timestamp("1970-01-01") + expr("INTERVAL 1 MICROSECOND") * ordinal

    def origin(self, first_ordinal: Column) -> Column:
        return first_ordinal


class MonthEndGrid(Grid):
    """A grid of calendar month ends. Month ends have even ordinals, and the days between them have odd ones."""

    step = 2

    def number(self, ts: Column) -> Column:
        return ((year(ts) - 1970) * 12 + month(ts)) * 2 - (ts < last_day(ts)).cast(
            "long"
        )

    def time(self, ordinal: Column) -> Column:
        return last_day(
            add_months(expr("DATE '1969-12-01'"), (ordinal / 2).cast("int"))
        )

    def origin(self, first_ordinal: Column) -> Column:
        return first_ordinal + pmod(first_ordinal, lit(2))


HOURS = HourlyGrid()
MONTH_ENDS = MonthEndGrid()


def align_to_grid(
    df: DataFrame, grid: Grid = HOURS, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Keep the rows on their series' grid, adding the grid ``origin``, grid size ``n_grid`` and row ``position``.

    This is the sparse form of ``resample_to_grid``: gaps appear as skipped positions rather than extra rows.
    """
    window = unbounded_window(keys, ts)
    bounds = {
        "origin": grid.origin(F.min("_at").over(window)),
        "_last": F.max("_at").over(window),
    }
    return (
        df.withColumn("_at", grid.number(F.col(ts)))
        .withColumns(bounds)
        .filter(f"(_at - origin) % {grid.step} = 0")
        .withColumn("n_grid", expr(f"(_last - origin) DIV {grid.step} + 1"))
        .withColumn("position", expr(f"(_at - origin) DIV {grid.step}"))
        .drop("_at", "_last")
    )


def resample_to_grid(
    df: DataFrame,
    cols: ColumnNames,
    grid: Grid = HOURS,
    snap: bool = False,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Return one row per grid point in each series' time range. Unmatched points get ``is_gap`` and null ``cols``.

    With ``snap``, ``snapped_<col>`` holds the latest value since the previous grid point, which preserves prices for
    months that end on a weekend. Each row is exploded into the grid points up to the next row, avoiding a join.
    """

    def ceil_position(ordinal_sql: str) -> Column:
        return expr(f"({ordinal_sql} - _origin + {grid.step - 1}) DIV {grid.step}")

    window_exprs = {
        "_origin": grid.origin(F.min("_at").over(expanding_window(keys, ts))),
        "_next": lead("_at").over(ordered_window(keys, ts)),
    }
    grid_points = (
        df.withColumn("_at", grid.number(F.col(ts)))
        .withColumns(window_exprs)
        .withColumns(
            {
                "_from": ceil_position("_at"),
                "_until": ceil_position("coalesce(_next, _at + 1)"),
            }
        )
        .withColumn(
            "_piece",
            expr(
                f"explode(IF(_from < _until, sequence(_from, _until - 1, {_CHUNK_SIZE}), NULL))"
            ),
        )
        .withColumn(
            "_position",
            expr(
                f"explode(sequence(_piece, least(_piece + {_CHUNK_SIZE}, _until) - 1))"
            ),
        )
    )
    is_exact_match = expr(f"_origin + _position * {grid.step} = _at")
    values = [when(is_exact_match, F.col(col)).alias(col) for col in cols]
    if snap:
        values += [
            when(expr("_position = _from"), F.col(col)).alias(f"snapped_{col}")
            for col in cols
        ]
    grid_ts = grid.time_at(F.col("_origin"), F.col("_position"))
    return grid_points.select(
        *keys, grid_ts.alias(ts), *values, (~is_exact_match).alias("is_gap")
    )


def interpolate_time(
    df: DataFrame,
    col: str,
    backfill: bool = False,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Fill nulls by time-weighted linear interpolation between the nearest non-null values.

    Trailing nulls are forward-filled. Leading nulls remain unless ``backfill`` fills them with the first non-null value.
    """
    cumulative_window = expanding_window(keys, ts)
    window = ordered_window(keys, ts)
    neighbors = {
        "_before": last(col, ignorenulls=True).over(cumulative_window),
        "_before_at": last("_known_at", ignorenulls=True).over(cumulative_window),
        "_after": next_non_null(col).over(window),
        "_after_at": next_non_null("_known_at").over(window),
    }
    interpolated = expr(
        "_before + (_after - _before) * try_divide(_at - _before_at, _after_at - _before_at)"
    )
    return (
        df.withColumn("_at", epoch_micros(F.col(ts)))
        .withColumn("_known_at", when(isnotnull(col), F.col("_at")))
        .withColumns(neighbors)
        .withColumn(
            col,
            coalesce(col, interpolated, "_before", *(["_after"] if backfill else [])),
        )
        .drop("_at", "_known_at", *neighbors)
    )
