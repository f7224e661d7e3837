"""Hypothesis tests for means and simple linear regression, computed with Spark's built-in aggregates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    expr,
    lag,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from barloom.columns import KEYS, ColumnNames, alias_columns
from barloom.functions.distributions import student_t_two_sided_p_value
from barloom.functions.numeric import EPSILON, is_non_constant
from barloom.functions.windows import ordered_window, unbounded_window

# A fit is perfect if at most this fraction of the variance is unexplained; such residuals are floating-point noise.
PERFECT_FIT_TOLERANCE = 1e-12


def noise_tests(
    df: DataFrame, col: str, mu: float = 0.0, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Compute ``ttest_mean`` and ``durbin_watson`` in a single pass over each series."""
    value = F.col(col)
    diff_df = df.withColumn("_step", value - lag(col).over(ordered_window(keys, ts)))
    dw_stat = try_divide(expr("sum(_step * _step)"), F.sum(value * value))
    return ttest_mean(diff_df, col, mu, keys, durbin_watson=dw_stat)


def ttest_mean(
    df: DataFrame,
    col: str,
    mu: float = 0.0,
    keys: ColumnNames = KEYS,
    **extra_aggs: Column,
) -> DataFrame:
    """Run a two-sided t-test of each series' mean against ``mu``; null for a single value or a constant series.

    ``extra_aggs`` are additional aggregates to compute in the same pass.
    """
    count = F.count(col)
    mean = avg(col)
    stddev = stddev_samp(col)
    t_stat = when(stddev >= EPSILON, try_divide(mean - mu, stddev) * sqrt(count))
    aggregates = {"n_values": count, "mean_value": mean, "t_stat": t_stat, **extra_aggs}
    stats_df = df.groupBy(*keys).agg(*alias_columns(aggregates))
    return stats_df.withColumn(
        "p_value", student_t_two_sided_p_value(F.col("t_stat"), F.col("n_values") - 1)
    )


def durbin_watson(
    df: DataFrame, col: str, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Compute the Durbin-Watson statistic of the uncentred values; near 2 means no first-order autocorrelation."""
    return noise_tests(df, col, keys=keys, ts=ts).select(*keys, "durbin_watson")


def ols_fit(df: DataFrame, y: str, x: str, keys: ColumnNames = KEYS) -> DataFrame:
    """Return the OLS ``intercept`` and ``slope`` of ``y`` on ``x`` per series; null if ``x`` is constant."""
    non_null_df = df.dropna(subset=[y, x])
    return non_null_df.groupBy(*keys).agg(
        F.count("*").alias("n_values"),
        when(is_non_constant(x), regr_intercept(y, x)).alias("intercept"),
        when(is_non_constant(x), regr_slope(y, x)).alias("slope"),
    )


def ols_residuals(
    df: DataFrame,
    pairs: Mapping[str, tuple[str, str]],
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Add a column of residuals from the per-series OLS fit of ``y`` on ``x`` for each ``name: (y, x)`` in ``pairs``.

    Residuals are exactly 0 if the fit is perfect, and null if ``x`` is constant.
    """
    window = unbounded_window(keys, ts)
    residuals, denoised = {}, {}
    for name, (y, x) in pairs.items():
        fitted = regr_intercept(y, x).over(window) + regr_slope(y, x).over(
            window
        ) * F.col(x)
        residuals[name] = F.col(y) - fitted
        is_perfect_fit = (
            var_pop(name).over(window)
            <= var_pop(y).over(window) * PERFECT_FIT_TOLERANCE
        )
        denoised[name] = when(is_perfect_fit, 0.0).otherwise(F.col(name))
    return df.withColumns(residuals).withColumns(denoised)


def ols_coef_test(
    df: DataFrame,
    y: str,
    x: str,
    slope: float = 1.0,
    intercept: float = 0.0,
    keys: ColumnNames = KEYS,
) -> DataFrame:
    """Regress ``y`` on ``x`` per series and t-test each coefficient against its hypothesised value.

    Series with fewer than three rows or a constant ``x`` are dropped. Test results are null for a perfect fit.
    """
    # The prices are nearly equal, so regressing the deviation from the hypothesised line avoids losing precision.
    deviations_df = df.dropna(subset=[y, x]).select(
        *keys,
        F.col(x).alias("x"),
        F.col(y).alias("y"),
        (F.col(y) - F.col(x) * slope - intercept).alias("excess"),
    )
    moments_df = deviations_df.groupBy(*keys).agg(
        expr("count(*) AS n_values"),
        is_non_constant("x").alias("x_varies"),
        is_non_constant("y").alias("y_varies"),
        expr("avg(x) AS mean_x"),
        expr("regr_sxx(excess, x) AS sxx"),
        expr("regr_syy(y, x) AS syy"),
        expr("regr_slope(excess, x) AS slope_excess"),
        expr("regr_intercept(excess, x) AS intercept_excess"),
        expr(
            "regr_syy(excess, x) - regr_slope(excess, x) * regr_sxy(excess, x) AS sse"
        ),
    )
    mse_sql = f"IF(y_varies AND sse > {PERFECT_FIT_TOLERANCE} * syy, sse / (n_values - 2), NULL)"
    slope_t = expr(f"try_divide(slope_excess, sqrt({mse_sql} / sxx))")
    intercept_t = expr(
        f"try_divide(intercept_excess, sqrt({mse_sql} * (1 / n_values + mean_x * mean_x / sxx)))"
    )
    degrees_of_freedom = F.col("n_values") - 2
    return (
        moments_df.filter("n_values >= 3 AND x_varies")
        .withColumns({"slope_t": slope_t, "intercept_t": intercept_t})
        .select(
            *keys,
            "n_values",
            (F.col("intercept_excess") + intercept).alias("intercept"),
            (F.col("slope_excess") + slope).alias("slope"),
            "slope_t",
            student_t_two_sided_p_value(F.col("slope_t"), degrees_of_freedom).alias(
                "slope_p"
            ),
            "intercept_t",
            student_t_two_sided_p_value(F.col("intercept_t"), degrees_of_freedom).alias(
                "intercept_p"
            ),
        )
    )
