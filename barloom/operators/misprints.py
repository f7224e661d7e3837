"""Bad price detection using a rolling median, for series of any size."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    when,
)

from barloom.columns import KEYS, ColumnNames
from barloom.functions.numeric import finite_or_null
from barloom.operators.cells import apply_rolling_in_cells


def flag_bad_prices(
    df: DataFrame,
    col: str,
    reach: int = 5,
    max_ratio: float = 1.25,
    keys: ColumnNames = KEYS,
    order: ColumnNames = ("ts",),
) -> DataFrame:
    """Add ``is_misprint`` and ``local_median``, the median of positive prices within ``reach`` rows on either side.

    A price is flagged if it is not a finite positive number or differs from the median by more than a factor of
    ``max_ratio``. Series-wide outlier fences cannot distinguish a bad price from a trend, whereas a rolling median
    tracks both trends and level shifts. Even counts use the lower median, so it is always a traded price.
    """
    if max_ratio <= 1:
        raise ValueError(
            f"The largest ratio to the median must be above one, not {max_ratio}"
        )
    price = when(finite_or_null(col) > 0, F.col(col))
    median = F.col("local_median")

    def collect_window_prices(series_window: WindowSpec) -> dict[str, Column]:
        return {
            "local_median": collect_list(price).over(
                series_window.rowsBetween(-reach, reach)
            )
        }

    lower_median = get(sort_array(median), ((size(median) - 1) / 2).cast("int"))
    with_median = apply_rolling_in_cells(
        df, collect_window_prices, reach, keys, order
    ).withColumn("local_median", lower_median)
    is_valid = price.between(median / max_ratio, median * max_ratio)
    return with_median.withColumn("is_misprint", ~coalesce(is_valid, lit(False)))
