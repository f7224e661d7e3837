"""Time range filters and slices. All bounds are literals, so the predicates are pushed down to the Parquet scan."""

import operator
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, date_add, lit, next_day, posexplode

from barloom.functions.times import DateTimeLike, timestamp

# Comparison operators for the start and end of a range, keyed by which bounds are inclusive.
_COMPARISONS = {
    "neither": (operator.gt, operator.lt),
    "left": (operator.ge, operator.lt),
    "right": (operator.gt, operator.le),
    "both": (operator.ge, operator.le),
}


def _is_in_time_range(
    ts: str, start: DateTimeLike | None, end: DateTimeLike | None, inclusive: str
) -> Column:
    if inclusive not in _COMPARISONS:
        raise ValueError(
            f"inclusive must be one of {sorted(_COMPARISONS)}, not {inclusive!r}"
        )
    bounds = zip(_COMPARISONS[inclusive], (start, end))
    predicates = (
        compare(col(ts), timestamp(bound))
        for compare, bound in bounds
        if bound is not None
    )
    return reduce(operator.and_, predicates, lit(True))


def filter_time_range(
    df: DataFrame,
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
    inclusive: str = "neither",
    ts: str = "ts",
) -> DataFrame:
    """Return the rows between ``start`` and ``end``; None leaves that side unbounded."""
    return df.filter(_is_in_time_range(ts, start, end, inclusive))


def slice_time_ranges(
    df: DataFrame,
    ranges: Sequence[tuple[DateTimeLike | None, DateTimeLike | None]],
    inclusive: str = "neither",
    ts: str = "ts",
) -> DataFrame:
    """Return the rows in each ``(start, end)`` range, with its zero-based index in ``slice_no``. Ranges may overlap."""
    predicates = [_is_in_time_range(ts, start, end, inclusive) for start, end in ranges]
    filtered_df = df.filter(reduce(operator.or_, predicates))
    exploded_df = filtered_df.select(
        "*", posexplode(array(*predicates)).alias("slice_no", "_inside")
    )
    return exploded_df.filter("_inside").drop("_inside")


def periodic_slices(
    df: DataFrame,
    start: date,
    length_days: int = 29,
    stride_days: int = 150,
    n_slices: int = 5,
    ts: str = "ts",
) -> DataFrame:
    """Return the rows in evenly spaced ranges with exclusive bounds.

    Adds ``slice_no``, ``slice_start`` and ``first_sunday``, the first Sunday after ``slice_start``.
    """
    start_dates = [
        start + timedelta(days=stride_days * slice_no) for slice_no in range(n_slices)
    ]
    sliced_df = slice_time_ranges(
        df, [(day, day + timedelta(days=length_days)) for day in start_dates], ts=ts
    )
    slice_start = date_add(timestamp(start).cast("date"), col("slice_no") * stride_days)
    return sliced_df.withColumns(
        {"slice_start": slice_start, "first_sunday": next_day(slice_start, "Sunday")}
    )
