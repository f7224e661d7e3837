"""Residual diagnostics for model summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    exp,
    expr,
    isnotnull,
    lag,
    lit,
    nanvl,
    try_divide,
    when,
)

from barloom.columns import KEYS, ColumnNames, alias_columns
from barloom.functions.distributions import chi_squared_sf, f_test_two_sided_p_value
from barloom.functions.windows import ordered_window, unbounded_window
from barloom.operators.ordering import add_row_numbers


def check_residuals(
    df: DataFrame, col: str, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Test the ``n_errors`` residuals of each series for independence, normality and constant variance.

    ``q_stat`` is the Ljung-Box statistic at lag 1. ``jb_stat`` is the Jarque-Bera statistic, computed from
    ``skewness`` and ``kurtosis`` (3 for a normal distribution). ``variance_ratio`` is the sum of squares of the last
    third divided by that of the first. Each test has a p-value, and a small one rejects the null hypothesis.
    Undefined results are null.
    """
    numbered_df = add_row_numbers(df.filter(isnotnull(col)), keys, ts)
    centred_df = numbered_df.withColumn(
        "_centred", F.col(col) - avg(col).over(unbounded_window(keys, ts))
    )
    lagged_df = centred_df.withColumn(
        "_previous", lag("_centred").over(ordered_window(keys, ts))
    )
    n = count("*")
    subsample_size = F.round(F.col("n_rows") / 3)
    row_no = F.col("row_no")

    def central_moment(order: int) -> Column:
        return avg(F.col("_centred") ** order)

    def sum_squares(condition: Column) -> Column:
        return F.sum(when(condition, F.col(col) ** 2))

    autocorrelation = try_divide(
        expr("sum(_centred * _previous)"), n * central_moment(2)
    )
    statistics = {
        "q_stat": try_divide(n * (n + 2.0) * autocorrelation**2, n - 1),
        "skewness": try_divide(central_moment(3), central_moment(2) ** 1.5),
        "kurtosis": try_divide(central_moment(4), central_moment(2) ** 2),
        "variance_ratio": try_divide(
            sum_squares(row_no >= F.col("n_rows") - subsample_size),
            sum_squares(row_no < subsample_size),
        ),
    }
    stats_without_nan = {
        name: nanvl(value, lit(None)) for name, value in statistics.items()
    }
    jarque_bera = expr(
        "n_errors / 6 * (skewness * skewness + pow(kurtosis - 3, 2) / 4)"
    )
    return (
        lagged_df.groupBy(*keys)
        .agg(n.alias("n_errors"), *alias_columns(stats_without_nan))
        .select(
            *keys,
            "n_errors",
            "q_stat",
            chi_squared_sf(F.col("q_stat"), lit(1)).alias("q_p"),
            "skewness",
            "kurtosis",
            jarque_bera.alias("jb_stat"),
            exp(-jarque_bera / 2).alias("jb_p"),
            "variance_ratio",
            f_test_two_sided_p_value(
                F.col("variance_ratio"), F.round(F.col("n_errors") / 3)
            ).alias("variance_p"),
        )
    )
