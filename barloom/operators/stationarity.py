"""Unit-root tests: augmented Dickey-Fuller (ADF), and Engle-Granger for cointegration."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, when, zip_with

from barloom.columns import KEYS, ColumnNames
from barloom.functions.distributions import normal_cdf
from barloom.operators.blocks import Block, Blocks, Summary, count_excess_overlap
from barloom.operators.grouped import Results, Series, apply_to_series, drop_nulls
from barloom.operators.regression import PERFECT_FIT_TOLERANCE, ols_residuals
from barloom.session import truncate_lineage

MIN_VALUES = 30

# A regressor is collinear if the preceding regressors leave less than this fraction of its norm unexplained.
_SINGULAR_TOLERANCE = 1e-9
_CHUNK_ROWS = 2048


@dataclass(frozen=True)
class _ResponseSurface:
    """Polynomials in tau, with coefficients in ascending degree, that approximate the z-score of its p-value."""

    lowest: float
    switch: float
    highest: float
    left: tuple[float, ...]
    right: tuple[float, ...]

    def p_value(self, tau: Column) -> Column:
        left, right = (
            reduce(
                lambda acc, coefficient: tau * acc + coefficient, reversed(polynomial)
            )
            for polynomial in (self.left, self.right)
        )
        z_score = when(tau <= self.switch, left).otherwise(right)
        return (
            when(tau < self.lowest, 0.0)
            .when(tau > self.highest, 1.0)
            .otherwise(normal_cdf(z_score))
        )


# MacKinnon (1994) coefficients for a test with a constant, for one series and two series respectively.
_ADF_SURFACE = _ResponseSurface(
    -18.83,
    -1.61,
    2.74,
    (2.1659, 1.4412, 0.038269),
    (1.7339, 0.93202, -0.12745, -0.010368),
)
_COINTEGRATION_SURFACE = _ResponseSurface(
    -18.86,
    -2.62,
    0.92,
    (2.92, 1.5012, 0.039796),
    (2.1945, 0.64695, -0.29198, -0.042377),
)


def _adf_qr_factor(values: np.ndarray, lags: int, origin: float | None) -> np.ndarray:
    """Return the R factor of the QR decomposition of the ADF regression matrix.

    The columns are the constant, the lagged level, ``lags`` lagged differences and the current difference.
    ``origin`` is subtracted from the levels; if it is None, the constant is omitted.
    """
    level = values[lags:-1]
    r_factor = np.empty((0, lags + 2 + (origin is not None)))
    if not len(level):
        return r_factor
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    base_regressors = np.column_stack(
        [level] if origin is None else [np.ones_like(level), level - origin]
    )
    for start in range(0, len(level), _CHUNK_ROWS):
        rows = slice(start, start + _CHUNK_ROWS)
        chunk = np.hstack([base_regressors[rows], diffs[rows, 1:], diffs[rows, :1]])
        r_factor = np.linalg.qr(np.vstack([r_factor, chunk]), mode="r")
    return r_factor


def _is_degenerate(
    r_factor: np.ndarray, first_value: float, value_range: float
) -> bool:
    """Return whether the values are constant up to rounding error, or the regression is singular or a perfect fit."""
    residual_norms = abs(np.diag(r_factor))
    column_norms = np.linalg.norm(r_factor, axis=0)
    is_constant = value_range <= _SINGULAR_TOLERANCE * abs(first_value)
    is_singular = (residual_norms <= _SINGULAR_TOLERANCE * column_norms).any()
    return (
        is_constant
        or is_singular
        or residual_norms[-1] ** 2 <= PERFECT_FIT_TOLERANCE * column_norms[-1] ** 2
    )


def _resolve_max_lag(n: int, max_lag: int | None) -> int:
    """Return ``max_lag``, defaulting to Schwert's rule, capped at the largest lag the series length allows."""
    return min(
        math.ceil(12 * (n / 100) ** 0.25) if max_lag is None else max_lag, n // 2 - 2
    )


def _dickey_fuller(
    values: np.ndarray, max_lag: int | None, choose_lag: bool, constant: bool
) -> dict:
    lags = _resolve_max_lag(len(values), max_lag)
    origin = values[0] if constant else None
    r_factor = _adf_qr_factor(values, lags, origin)
    return _adf_statistic(
        r_factor, values[: lags + 1], len(values), np.ptp(values), choose_lag, origin
    )


def _adf_statistic(
    r_factor: np.ndarray,
    head: np.ndarray,
    n: int,
    value_range: float,
    choose_lag: bool,
    origin: float | None,
) -> dict:
    """Compute the ADF statistic of ``n`` values from the R factor of the maximum-lag regression.

    ``head`` holds the presample values, which enter that regression only as lags.
    """
    lags = len(head) - 1
    level_idx = int(origin is not None)
    if _is_degenerate(r_factor, head[0], value_range):
        return {"used_lag": None, "n_obs": None, "tau": None}
    if choose_lag:
        # The candidate models are nested, so the last column of R gives the residual sum of squares of each.
        sse_by_lag = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][level_idx + 1 :]
        lags = int(
            np.argmin((n - 1 - lags) * np.log(sse_by_lag) + 2 * np.arange(lags + 1))
        )
        # Refit with the selected lag: drop the unused lag columns and add the leading rows that are now usable.
        selected_cols = r_factor[:, [*range(level_idx + 1 + lags), -1]]
        r_factor = np.linalg.qr(
            np.vstack([selected_cols, _adf_qr_factor(head, lags, origin)]), mode="r"
        )
    n_obs = n - 1 - lags
    inverse_row = np.linalg.inv(r_factor[:-1, :-1])[level_idx]
    coefficient = inverse_row @ r_factor[:-1, -1]
    standard_error = (
        abs(r_factor[-1, -1])
        / math.sqrt(n_obs - len(inverse_row))
        * np.linalg.norm(inverse_row)
    )
    return {"used_lag": lags, "n_obs": n_obs, "tau": coefficient / standard_error}


def _unit_root_statistics(
    df: DataFrame,
    cols: ColumnNames,
    max_lag: int | None,
    choose_lag: bool,
    constant: bool,
    keys: ColumnNames,
    ts: str,
) -> DataFrame:
    def run_adf(series: Series) -> Results:
        for col in cols:
            values = drop_nulls(series[col])
            if len(values) >= MIN_VALUES:
                yield {
                    "measure": col,
                    **_dickey_fuller(values, max_lag, choose_lag, constant),
                }

    schema = "measure string, used_lag int, n_obs long, tau double"
    return apply_to_series(df.select(*keys, ts, *cols), run_adf, schema, keys, ts)


def adf_test(
    df: DataFrame,
    cols: ColumnNames,
    max_lag: int | None = None,
    choose_lag: bool = True,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Run the augmented Dickey-Fuller test with a constant on each column (``measure``) with at least 30 values.

    With ``choose_lag``, the lag is selected by AIC up to ``max_lag``; otherwise ``max_lag`` is used. A small
    ``p_value`` rejects a unit root. Results are null if the regression is singular or a perfect fit.
    """
    stats_df = _unit_root_statistics(df, cols, max_lag, choose_lag, True, keys, ts)
    return stats_df.withColumn("p_value", _ADF_SURFACE.p_value(F.col("tau")))


def adf_overlap(max_lag: int | None = None) -> Column:
    """Return a block overlap, in rows, that is sufficient for ``adf_test_blocks``."""
    return (
        floor(12 * (F.col("n_rows") / 100) ** 0.25) + 3
        if max_lag is None
        else lit(max_lag + 1)
    )


def adf_test_blocks(
    blocks: Blocks, col: str, max_lag: int | None = None, choose_lag: bool = True
) -> DataFrame:
    """Run a blockwise ``adf_test`` on one column, for series of any length.

    Each block computes the R factor of its rows in the maximum-lag regression. The merged factor also covers every
    smaller lag, so lag selection and refitting need no second pass.
    """
    stats_df = _unit_root_blocks(blocks, col, max_lag, choose_lag, constant=True)
    return stats_df.withColumn("p_value", _ADF_SURFACE.p_value(F.col("tau")))


def _filter_testable_series(blocks: Blocks) -> Blocks:
    return replace(blocks, table=blocks.table.filter(F.col("n_rows") >= MIN_VALUES))


def _unit_root_blocks(
    blocks: Blocks, col: str, max_lag: int | None, choose_lag: bool, constant: bool
) -> DataFrame:
    def summarise(block: Block) -> Summary:
        lags = _resolve_max_lag(block["n_rows"], max_lag)
        block_values = block[col][block["n_lead"] :]
        origin = block[f"{col}_first"] if constant else None
        r_factor = _adf_qr_factor(
            block[col][count_excess_overlap(block, lags + 1) :], lags, origin
        )
        head = np.zeros(lags + 1)
        head_view = head[block["first_row"] :][: len(block_values)]
        head_view[:] = block_values[: len(head_view)]
        return [
            r_factor.ravel(),
            head,
            np.array([block_values.max(), -block_values.min()]),
        ]

    def merge(left: Summary, right: Summary) -> Summary:
        stacked = np.append(left[0], right[0]).reshape(-1, len(left[1]) + 1 + constant)
        r_factor = np.linalg.qr(stacked, mode="r") if len(stacked) else stacked
        return [r_factor.ravel(), left[1] + right[1], np.maximum(left[2], right[2])]

    def finalise(n_rows: int, summary: Summary) -> dict:
        r_factor, head, extrema = summary
        r_factor = r_factor.reshape(-1, len(head) + 1 + constant)
        return _adf_statistic(
            r_factor,
            head,
            n_rows,
            extrema.sum(),
            choose_lag,
            head[0] if constant else None,
        )

    return _filter_testable_series(blocks).reduce(
        summarise, merge, finalise, "used_lag int, n_obs long, tau double"
    )


def cointegration_test(
    df: DataFrame,
    pairs: Mapping[str, tuple[str, str]],
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Run the Engle-Granger (1987) cointegration test for each ``measure: (y, x)`` in ``pairs``.

    A small ``p_value`` indicates that the residuals of ``y`` on ``x`` are stationary, so the two share a long-run
    equilibrium. Results are null if either column is constant or the two are perfectly collinear.
    """
    residuals_df = ols_residuals(df, pairs, keys, ts).fillna(0.0, subset=list(pairs))
    stats_df = _unit_root_statistics(
        residuals_df, list(pairs), None, True, False, keys, ts
    )
    return stats_df.withColumn("p_value", _COINTEGRATION_SURFACE.p_value(F.col("tau")))


def cointegration_test_blocks(blocks: Blocks, y: str, x: str) -> DataFrame:
    """Run a blockwise ``cointegration_test``, for series of any length.

    The first pass computes the OLS ``intercept``, ``slope`` and ``residual_sd``, which are included in the output.
    The second tests the residuals without materialising them. The blocks must overlap by ``adf_overlap``.
    All results are null if ``x`` is constant; the test results are also null for a perfect fit.
    """
    ols_df = truncate_lineage(_fit_ols_blocks(_filter_testable_series(blocks), y, x))
    fitted_blocks = blocks.join(ols_df.filter("residual_sd > 0"), lit(0))
    residuals = zip_with(
        y,
        x,
        lambda y_value, x_value: y_value
        - F.col("intercept")
        - F.col("slope") * x_value,
    )
    residual_blocks = replace(
        fitted_blocks,
        table=fitted_blocks.table.withColumn("_residual", residuals).drop(y, x),
    )
    stats_df = _unit_root_blocks(
        residual_blocks, "_residual", None, True, constant=False
    ).drop("n_rows")
    return ols_df.join(stats_df, list(blocks.keys), "left").withColumn(
        "p_value", _COINTEGRATION_SURFACE.p_value(F.col("tau"))
    )


def _fit_ols_blocks(blocks: Blocks, y: str, x: str) -> DataFrame:
    def compute_r_factor(*matrices: np.ndarray) -> np.ndarray:
        return np.linalg.qr(
            np.concatenate([np.zeros(9), *map(np.ravel, matrices)]).reshape(-1, 3),
            mode="r",
        ).ravel()

    def summarise(block: Block) -> Summary:
        # Subtract the first row of the series so that a constant column becomes exactly zero.
        origin = np.array([block[f"{x}_first"], block[f"{y}_first"]])
        block_values = np.column_stack([block[x], block[y]])[block["n_lead"] :]
        return [
            compute_r_factor(np.insert(block_values - origin, 0, 1.0, axis=1)),
            origin,
        ]

    def finalise(n_rows: int, summary: Summary) -> dict:
        r_factor = summary[0].reshape(3, 3)
        if not r_factor[1, 1]:
            return {"intercept": None, "slope": None, "residual_sd": None}
        slope, (x_mean, y_mean) = (
            r_factor[1, 2] / r_factor[1, 1],
            summary[1] + r_factor[0, 1:] / r_factor[0, 0],
        )
        explained_ss, residual_ss = r_factor[1:, 2] ** 2
        variance = (
            residual_ss / (n_rows - 2)
            if residual_ss > PERFECT_FIT_TOLERANCE * (explained_ss + residual_ss)
            else 0.0
        )
        return {
            "intercept": y_mean - slope * x_mean,
            "slope": slope,
            "residual_sd": math.sqrt(variance),
        }

    schema = "intercept double, slope double, residual_sd double"
    return blocks.reduce(
        summarise,
        lambda left, right: [compute_r_factor(left[0], right[0]), left[1]],
        finalise,
        schema,
    )
