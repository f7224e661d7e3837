"""Walk-forward validation, lag order selection and significance tests for linear models of series too long for one task.

The triangular QR factor of a set of examples gives both their least-squares fit and the squared error of any other
linear model on them. Per-segment factors are therefore enough to evaluate all folds at once, whatever their length.
"""

from collections.abc import Callable, Iterable
from dataclasses import replace
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, lit, try_divide

from barloom.functions.distributions import chi_squared_sf, student_t_two_sided_p_value
from barloom.models.least_squares import (
    LinearFit,
    update_qr_factor,
    solve_qr_factor,
    stack_factors,
)
from barloom.models.linear import get_block_examples
from barloom.operators.blocks import Block, Blocks, Summary
from barloom.operators.lags import LagDesign
from barloom.session import truncate_lineage

# A column is linearly dependent if the preceding columns leave less than this fraction of its norm unexplained.
_SINGULAR_TOLERANCE = 1e-9
_FOLD_SCHEMA = (
    "fold_no: int, n_train: long, n_test: long, mse: double, no_change_mse: double"
)
_LAG_ORDER_SCHEMA = "n_obs: long, lags: int, pacf: double, aic: double, bic: double, best_by_aic: boolean, best_by_bic: boolean"
_CAUSALITY_SCHEMA = (
    "cause: string, n_obs: long, explained_share: double, wald_stat: double"
)


def walk_forward_blocks(
    blocks: Blocks, design: LagDesign, n_folds: int = 10, gap: int = 24
) -> DataFrame:
    """Return ``n_train``, ``n_test``, the one-step ``mse`` and the ``no_change_mse`` per series and ``fold_no``.

    The last ``n_folds`` segments of n // (``n_folds`` + 1) examples are the test sets. Each fold trains on all earlier
    examples except the most recent ``gap``. Folds with fewer than ``design.min_examples`` training examples are
    skipped. All folds are evaluated in a single pass over the blocks.
    """
    if n_folds < 1 or gap < 0:
        raise ValueError(
            f"There must be a fold, and the gap cannot be negative: {n_folds} folds, gap {gap}"
        )
    baseline = LinearFit(
        0.0,
        np.eye(len(design.feature_sources))[(design.lags - 1) * len(design.columns)],
    )

    def get_segments(n: int) -> list[tuple[int, int]]:
        """Return each fold's incremental training range, followed by each fold's test range."""
        test_bounds = [
            n - n // (n_folds + 1) * remaining for remaining in range(n_folds, -1, -1)
        ]
        return [
            *pairwise([0, *(max(start - gap, 0) for start in test_bounds[:-1])]),
            *pairwise(test_bounds),
        ]

    def finalise(n: int, factors: list[np.ndarray], origin: np.ndarray) -> dict:
        folds = []
        n_test = n // (n_folds + 1)
        train_factors = accumulate(factors[:n_folds], stack_factors)
        for fold_no, (train_factor, test_factor, (_, n_train)) in enumerate(
            zip(train_factors, factors[n_folds:], get_segments(n))
        ):
            if n_test and n_train >= design.min_examples:
                models = {
                    "mse": solve_qr_factor(train_factor, origin, n_train),
                    "no_change_mse": baseline,
                }
                metrics = {
                    name: _squared_error(model, test_factor, origin) / n_test
                    for name, model in models.items()
                }
                folds.append(
                    {
                        "fold_no": fold_no,
                        "n_train": n_train,
                        "n_test": n_test,
                        **metrics,
                    }
                )
        return {"folds": folds}

    per_series_df = _reduce_segments(
        blocks, design, get_segments, finalise, f"folds array<struct<{_FOLD_SCHEMA}>>"
    )
    return per_series_df.select(*blocks.keys, inline("folds"))


def coefficient_tests_blocks(blocks: Blocks, design: LagDesign) -> DataFrame:
    """Estimate the ``coefficient`` per series and ``term`` on all ``n_obs`` examples, and test whether it is zero.

    ``std_error`` assumes homoscedastic errors, which never holds for prices. ``robust_error`` (White, 1980) does not,
    and is used for ``t_stat`` and ``p_value``. It requires a second pass, in which each block sums the squared influence
    of its examples on each coefficient. All four are null if the regression is singular or a perfect fit.
    """
    terms = _get_term_names(design)

    def fit_model(n: int, factors: list[np.ndarray], origin: np.ndarray) -> dict:
        model = solve_qr_factor(factors[0], origin, n)
        return {
            "coefficient": np.append(model.intercept, model.slopes),
            "inverse": _invert_factor(factors[0]).ravel(),
        }

    def summarise_influence(block: Block) -> Summary:
        origin = _origin(block, design)[:-1]
        coefficients = block["coefficient"]
        inverse = block["inverse"].reshape(len(terms), len(terms))
        # The factor holds features relative to the origin, but the intercept is the prediction at zero.
        weights = np.vstack([inverse[0] - origin @ inverse[1:], inverse[1:]])
        examples, start, stop = get_block_examples(block, design, 0, block["n_rows"])
        sum_squares = np.zeros(len(terms) + 1)
        for features, labels in examples.in_chunks(start, stop):
            residuals = labels - coefficients[0] - features @ coefficients[1:]
            sensitivity = (
                np.insert(features - origin, 0, 1.0, axis=1) @ inverse @ weights.T
            )
            sum_squares += residuals**2 @ np.insert(sensitivity**2, 0, 1.0, axis=1)
        return [sum_squares, np.linalg.norm(weights, axis=1)]

    def compute_std_errors(n_rows: int, summary: Summary) -> dict:
        (sum_squares, scales), dof = summary, max(n_rows - design.lags - len(terms), 1)
        return {
            "std_error": np.sqrt(sum_squares[0] / dof) * scales,
            "robust_error": np.sqrt(sum_squares[1:]),
        }

    schema = "coefficient array<double>, inverse array<double>"
    models_df = truncate_lineage(
        _reduce_segments(blocks, design, lambda n: [(0, n)], fit_model, schema)
    )
    schema = "std_error array<double>, robust_error array<double>"
    std_errors_df = blocks.join(models_df, lit(0)).reduce(
        summarise_influence,
        lambda left, right: [left[0] + right[0], left[1]],
        compute_std_errors,
        schema,
    )
    per_series_df = models_df.join(
        std_errors_df.drop("n_rows"), list(blocks.keys)
    ).withColumn("term", lit(terms))
    by_term = inline(arrays_zip("term", "coefficient", "std_error", "robust_error"))
    per_term_df = per_series_df.select(
        *blocks.keys, (F.col("n_rows") - design.lags).alias("n_obs"), by_term
    )
    stats_df = per_term_df.withColumn(
        "t_stat", try_divide("coefficient", "robust_error")
    )
    return stats_df.withColumn(
        "p_value",
        student_t_two_sided_p_value(F.col("t_stat"), F.col("n_obs") - len(terms)),
    )


def lag_orders_blocks(blocks: Blocks, col: str, max_lags: int) -> DataFrame:
    """Return the autoregression's ``aic`` and ``bic`` per series and number of ``lags`` from 0, flagging the best order.

    ``pacf`` is the coefficient of the oldest lag, i.e. the least-squares partial autocorrelation. All orders are nested
    and fitted on the same ``n_obs`` examples, so they share one pass and one factor. Ties go to the lower order. A
    series produces no rows if its highest-order regression is singular or a perfect fit.
    """

    def finalise(n: int, factors: list[np.ndarray], _origin: np.ndarray) -> dict:
        reordered_factor = stack_factors(
            factors[0][:, [0, *range(max_lags, 0, -1), -1]]
        )
        if not _is_full_rank(reordered_factor):
            return {"orders": []}
        projected_labels = reordered_factor[:, -1]
        orders = np.arange(max_lags + 1)
        deviance = n * np.log(np.cumsum(projected_labels[::-1] ** 2)[::-1][1:] / n)
        scores = {
            "aic": deviance + 2 * (orders + 1),
            "bic": deviance + np.log(n) * (orders + 1),
        }
        best_flags = {
            f"best_by_{name}": orders == score.argmin()
            for name, score in scores.items()
        }
        columns = {
            "lags": orders,
            "pacf": np.append(
                np.nan, (projected_labels / np.diag(reordered_factor))[1:-1]
            ),
            **scores,
            **best_flags,
        }
        return {
            "orders": [
                {"n_obs": n, **dict(zip(columns, row))}
                for row in zip(*columns.values())
            ]
        }

    design = LagDesign(col, max_lags)
    schema = f"orders array<struct<{_LAG_ORDER_SCHEMA}>>"
    per_series_df = _reduce_segments(
        blocks, design, lambda n: [(0, n)], finalise, schema
    )
    return per_series_df.select(*blocks.keys, inline("orders"))


def causality_tests_blocks(
    blocks: Blocks, col_a: str, col_b: str, lags: int
) -> DataFrame:
    """Test Granger causality over ``lags`` lags per series, with each column in turn as the ``cause``.

    ``explained_share`` is the fraction of squared error removed by the tested lags, and a small ``p_value`` means the
    reduction is significant. Both regressions include one extra, untested lag, which keeps ``wald_stat`` chi-squared on
    levels with a unit root (Toda and Yamamoto, 1995), so the blocks must overlap by ``lags`` + 1 rows. The two tests
    share a single pass. Their results are null if the regression is singular or a perfect fit.
    """
    if lags < 1:
        raise ValueError(f"At least one lag must be tested, not {lags}")
    design = LagDesign(col_a, lags + 1, (col_b,), (col_b,))
    terms = [*_get_term_names(design), col_a]

    def run_wald_test(n: int, factor: np.ndarray, cause: str, effect: str) -> dict:
        tested_terms = [f"{cause}_lag{lag}" for lag in range(1, lags + 1)]
        control_terms = [
            term for term in terms if term not in (*tested_terms, cause, effect)
        ]
        reordered_factor = stack_factors(
            factor[
                :,
                [terms.index(term) for term in (*control_terms, *tested_terms, effect)],
            ]
        )
        if not _is_full_rank(reordered_factor):
            return {"cause": cause, "n_obs": n}
        explained_ss = np.square(reordered_factor[len(control_terms) : -1, -1]).sum()
        residual_ss = reordered_factor[-1, -1] ** 2
        wald_stat = explained_ss / residual_ss * (n - len(control_terms) - lags)
        return {
            "cause": cause,
            "n_obs": n,
            "explained_share": explained_ss / (explained_ss + residual_ss),
            "wald_stat": wald_stat,
        }

    def finalise(n: int, factors: list[np.ndarray], _origin: np.ndarray) -> dict:
        return {
            "tests": [
                run_wald_test(n, factors[0], col_a, col_b),
                run_wald_test(n, factors[0], col_b, col_a),
            ]
        }

    per_series_df = _reduce_segments(
        blocks,
        design,
        lambda n: [(0, n)],
        finalise,
        f"tests array<struct<{_CAUSALITY_SCHEMA}>>",
    )
    stats_df = per_series_df.select(*blocks.keys, inline("tests"))
    return stats_df.withColumn("p_value", chi_squared_sf(F.col("wald_stat"), lit(lags)))


def _reduce_segments(
    blocks: Blocks,
    design: LagDesign,
    get_segments: Callable[[int], Iterable[tuple[int, int]]],
    finalise: Callable[[int, list[np.ndarray], np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Reduce each series with n > 0 examples to one QR factor per segment, then apply ``finalise(n, factors, origin)``."""
    n_cols = len(design.feature_sources) + 2

    def summarise(block: Block) -> Summary:
        origin, factors = _origin(block, design), []
        for segment_start, segment_end in get_segments(block["n_rows"] - design.lags):
            examples, start, stop = get_block_examples(
                block, design, segment_start, segment_end + design.lags
            )
            factors.append(
                update_qr_factor(
                    np.zeros((1, n_cols)), examples.in_chunks(start, stop), origin
                ).ravel()
            )
        return [origin, *factors]

    def merge_factors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            stack_factors(np.append(left, right).reshape(-1, n_cols)).ravel()
            if right.any()
            else left
        )

    def merge(left: Summary, right: Summary) -> Summary:
        return [left[0], *map(merge_factors, left[1:], right[1:])]

    def finalise_summary(n_rows: int, summary: Summary) -> dict:
        return finalise(
            n_rows - design.lags,
            [factor.reshape(-1, n_cols) for factor in summary[1:]],
            summary[0],
        )

    eligible_blocks = replace(
        blocks, table=blocks.table.filter(F.col("n_rows") > design.lags)
    )
    return eligible_blocks.reduce(summarise, merge, finalise_summary, schema)


def _origin(block: Block, design: LagDesign) -> np.ndarray:
    """Return the series' first value of each feature and the label. Subtracting it makes a constant column zero."""
    return np.array(
        [block[f"{col}_first"] for col in (*design.feature_sources, design.target)]
    )


def _squared_error(model: LinearFit, factor: np.ndarray, origin: np.ndarray) -> float:
    """Return the sum of squared errors of ``model`` on the examples accumulated in ``factor``."""
    weights = np.concatenate(
        [[origin[-1] - model.predict(origin[:-1])], -model.slopes, [1.0]]
    )
    return np.square(factor @ weights).sum()


def _is_full_rank(factor: np.ndarray) -> bool:
    """Return whether all columns of ``factor``, including the label, are linearly independent."""
    is_square = len(factor) == factor.shape[1]
    return (
        is_square
        and (
            abs(np.diag(factor)) > _SINGULAR_TOLERANCE * np.linalg.norm(factor, axis=0)
        ).all()
    )


def _invert_factor(factor: np.ndarray) -> np.ndarray:
    """Invert the constant and feature part of ``factor``; return NaN if a feature or the label is linearly dependent."""
    n_terms = factor.shape[1] - 1
    return (
        np.linalg.inv(factor[:-1, :-1])
        if _is_full_rank(factor)
        else np.full((n_terms, n_terms), np.nan)
    )


def _get_term_names(design: LagDesign) -> list[str]:
    lag_terms = [
        f"{col}_lag{lag}" for lag in range(design.lags, 0, -1) for col in design.columns
    ]
    return ["intercept", *lag_terms, *design.current]
