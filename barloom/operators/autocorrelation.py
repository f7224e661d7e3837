"""Autocorrelations, partial autocorrelations and the Ljung-Box test.

Most operators take several columns, analyse the non-null values of each, and report the column name in ``measure``.
They load each series into a single task; use ``white_noise_test`` for series that are too long for that.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, sqrt, when

from barloom.columns import KEYS, ColumnNames, alias_columns
from barloom.functions.distributions import chi_squared_sf
from barloom.functions.numeric import EPSILON
from barloom.functions.windows import ordered_window, expanding_window
from barloom.operators.blocks import BLOCK_ROWS, Block, Summary, split_into_blocks
from barloom.operators.grouped import Results, Series, apply_to_series, drop_nulls

# Two-sided 95% critical value of the standard normal distribution.
Z_95 = 1.96


def _autocorrelations(values: np.ndarray, lags: int) -> np.ndarray:
    """Compute the autocorrelations at lags 1 to ``lags`` by FFT, centring on the overall mean."""
    fft_size = 1 << (len(values) + lags).bit_length()
    lag_products = np.fft.irfft(
        np.abs(np.fft.rfft(values - values.mean(), fft_size)) ** 2, fft_size
    )
    return lag_products[1 : lags + 1] / lag_products[0]


def _partial_autocorrelations(correlations: np.ndarray) -> np.ndarray:
    """Compute the last Yule-Walker coefficient of each order using the Durbin-Levinson recursion."""
    pacf_values = np.empty_like(correlations)
    ar_coefs = np.empty_like(correlations)
    variance = 1.0
    for order, correlation in enumerate(correlations):
        reversed_coefs = ar_coefs[:order][::-1]
        reflection_coef = (
            correlation - reversed_coefs @ correlations[:order]
        ) / variance
        ar_coefs[:order] -= reflection_coef * reversed_coefs
        ar_coefs[order] = pacf_values[order] = reflection_coef
        variance *= 1 - reflection_coef * reflection_coef
    return pacf_values


def correlogram(
    df: DataFrame,
    lags: Mapping[str, tuple[int, int | None]],
    min_range: float = EPSILON,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Return ``acf`` and ``pacf`` by ``lag_no``, with ``n_values`` and the half-widths of their 95% confidence bands.

    ``lags`` maps each column to its number of (ACF, PACF) lags. For n values, the ACF is capped at lag n - 1 and the
    PACF at n / 2; None requests that PACF maximum. Columns whose range within a series is less than ``min_range``
    produce no rows.
    """

    def compute_correlations(series: Series) -> Results:
        for col, (acf_lags, pacf_lags) in lags.items():
            values = drop_nulls(series[col])
            n = len(values)
            if n < 2 or not np.ptp(values) or np.ptp(values) < min_range:
                continue
            n_pacf = n // 2 if pacf_lags is None else min(pacf_lags, n // 2)
            n_lags = max(min(acf_lags, n - 1), n_pacf)
            acf_values = _autocorrelations(values, n_lags)
            pacf_values = np.full(n_lags, np.nan)
            pacf_values[:n_pacf] = _partial_autocorrelations(acf_values[:n_pacf])
            yield {
                "measure": col,
                "n_values": n,
                "lag_no": np.arange(1, n_lags + 1),
                "acf": acf_values,
                "pacf": pacf_values,
            }

    schema = "measure string, n_values long, lag_no int, acf double, pacf double"
    correlations_df = apply_to_series(
        df.select(*keys, ts, *lags), compute_correlations, schema, keys, ts
    )
    pacf_band = when(isnotnull("pacf"), Z_95 / sqrt("n_values"))
    return correlations_df.withColumns(
        {"acf_band": _bartlett_band([*keys, "measure"]), "pacf_band": pacf_band}
    )


def _bartlett_band(keys: ColumnNames) -> Column:
    preceding_lags_window = ordered_window(keys, "lag_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    variance_factor = 1 + 2 * coalesce(
        expr("sum(acf * acf)").over(preceding_lags_window), lit(0.0)
    )
    return Z_95 / sqrt("n_values") * sqrt(variance_factor)


def _q_stat(keys: ColumnNames) -> Column:
    weighted_squares = expr("sum(acf * acf / (n_values - lag_no))").over(
        expanding_window(keys, "lag_no")
    )
    return weighted_squares * expr("n_values * (n_values + 2D)")


def acf(
    df: DataFrame,
    cols: ColumnNames,
    lags: int,
    min_range: float = EPSILON,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Return autocorrelations up to ``lags``, with the half-width of Bartlett's 95% confidence ``band``."""
    correlations_df = correlogram(
        df, dict.fromkeys(cols, (lags, 0)), min_range, keys, ts
    )
    return correlations_df.select(
        *keys, "measure", "lag_no", "acf", F.col("acf_band").alias("band")
    )


def pacf(
    df: DataFrame,
    lags: Mapping[str, int | None],
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Return partial autocorrelations for each ``column: lags``, with the half-width of their 95% confidence ``band``."""
    correlations_df = correlogram(
        df, {col: (0, n_lags) for col, n_lags in lags.items()}, keys=keys, ts=ts
    )
    return correlations_df.select(
        *keys, "measure", "lag_no", "pacf", F.col("pacf_band").alias("band")
    )


def ljung_box(
    df: DataFrame,
    cols: ColumnNames,
    lags: int = 20,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Return the Ljung-Box (1978) white-noise statistic ``q_stat`` and its ``p_value`` at every lag up to ``lags``."""
    correlations_df = correlogram(df, dict.fromkeys(cols, (lags, 0)), keys=keys, ts=ts)
    stats_df = correlations_df.select(
        *keys, "measure", "lag_no", _q_stat([*keys, "measure"]).alias("q_stat")
    )
    return stats_df.withColumn(
        "p_value", chi_squared_sf(F.col("q_stat"), F.col("lag_no"))
    )


def white_noise_test(
    df: DataFrame,
    col: str,
    lags: int = 200,
    tested_lags: int = 20,
    of_changes: bool = False,
    keys: ColumnNames = KEYS,
    order: ColumnNames = ("ts",),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute ``acf`` and, up to ``tested_lags``, ``ljung_box`` of a column for series of any length.

    With ``of_changes``, the first differences are tested instead. Each pair of values is assigned to the block of the
    later value, whose overlap contains the earlier one. Blocks are centred on the mean of the whole series, so their
    sums of products are additive. Constant values produce no rows.
    """

    def summarise(block: Block) -> Summary:
        values = block[col]
        n_non_overlap = len(block[col]) - block["n_lead"]
        mean = block[f"{col}_mean"]
        if of_changes:
            values = np.diff(values)
            mean = (block[f"{col}_last"] - block[f"{col}_first"]) / (
                block["n_rows"] - 1
            )
        fft_size = 1 << (len(values) + lags).bit_length()
        centred = values - mean
        non_overlap = np.where(
            np.arange(len(values)) >= len(values) - n_non_overlap, centred, 0.0
        )
        lag_products = np.fft.irfft(
            np.fft.rfft(non_overlap, fft_size) * np.fft.rfft(centred, fft_size).conj(),
            fft_size,
        )
        return [
            lag_products[: lags + 1],
            np.array([values.max(initial=-np.inf), -values.min(initial=np.inf)]),
        ]

    def merge(left: Summary, right: Summary) -> Summary:
        return [left[0] + right[0], np.maximum(left[1], right[1])]

    def finalise(n_rows: int, summary: Summary) -> dict:
        (lag_products, extrema), n = summary, n_rows - of_changes
        return {
            "n_values": n,
            "acfs": (
                lag_products[1:n] / lag_products[0] if extrema.sum() >= EPSILON else []
            ),
        }

    blocks = split_into_blocks(
        df, [col], lags + of_changes, keys, order, block_rows, min_rows=2
    )
    per_series_df = blocks.reduce(
        summarise, merge, finalise, "n_values long, acfs array<double>"
    )
    # Repartition by key before exploding, so the window below does not need to shuffle one row per lag.
    acf_df = per_series_df.repartition(*keys).selectExpr(
        *keys, "n_values", "posexplode(acfs) AS (lag_no, acf)"
    )
    acf_df = acf_df.withColumn("lag_no", F.col("lag_no") + 1)
    stat_cols = {
        "band": _bartlett_band(keys),
        "q_stat": when(F.col("lag_no") <= tested_lags, _q_stat(keys)),
    }
    stats_df = acf_df.select(
        *keys, "lag_no", "n_values", "acf", *alias_columns(stat_cols)
    )
    return stats_df.withColumn(
        "p_value", chi_squared_sf(F.col("q_stat"), F.col("lag_no"))
    )
