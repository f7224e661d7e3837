"""Per-series linear autoregressions, fitted in a single task or distributed across tasks for unbounded series."""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, expr, greatest, lit, transform

from barloom.columns import KEYS, ColumnNames
from barloom.models.least_squares import (
    update_qr_factor,
    fit_lines,
    solve_qr_factor,
    stack_factors,
)
from barloom.operators.blocks import Block, Blocks, Summary, count_excess_overlap
from barloom.operators.grouped import Results, Series, apply_to_series
from barloom.operators.lags import Examples, LagDesign

LINEAR_MODEL_SCHEMA = (
    "n_train long, train_mse double, intercept double, slopes array<double>"
)


def fit_arx(
    df: DataFrame, design: LagDesign, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Fit each series with at least ``design.min_examples`` examples; ``slopes`` follow the design's feature order.

    Rows with a null in any design column are dropped before lagging.
    """

    def fit_series(series: Series) -> Results:
        examples = Examples(design, design.matrix(series))
        n_train = len(examples)
        if n_train >= design.min_examples:
            (model,) = fit_lines(examples, [n_train])
            residuals = [
                labels - model.predict(features)
                for features, labels in examples.in_chunks(0, n_train)
            ]
            train_mse = np.mean(np.concatenate(residuals) ** 2)
            yield {
                "n_train": n_train,
                "train_mse": train_mse,
                "intercept": model.intercept,
                "slopes": list(model.slopes),
            }

    non_null_df = df.select(*keys, ts, *design.columns).dropna(subset=design.columns)
    return apply_to_series(non_null_df, fit_series, LINEAR_MODEL_SCHEMA, keys, ts)


def fit_ar(
    df: DataFrame, col: str, lags: int = 9, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Run ``fit_arx`` on the column's own lags, ordered oldest first."""
    return fit_arx(df, LagDesign(col, lags), keys, ts)


def fit_blocks(
    blocks: Blocks, design: LagDesign, until_row: Column | None = None
) -> DataFrame:
    """Compute the same ``n_train``, ``intercept`` and ``slopes`` as ``fit_arx`` from blocks that overlap by the lags.

    Each block is reduced to the small triangular QR factor of its examples, and the factors are then merged (Demmel et
    al., 2012), which avoids the precision loss of sums of squares. Only rows before ``until_row`` are used for
    training, and a series needs at least one example.
    """
    n_cols = len(design.feature_sources) + 2

    def summarise(block: Block) -> Summary:
        # Subtracting the series' first row makes a constant column exactly zero.
        origin = np.array(
            [block[f"{col}_first"] for col in (*design.feature_sources, design.target)]
        )
        examples, start, stop = get_block_examples(block, design, 0, block["_until"])
        factor = update_qr_factor(
            np.zeros((1, n_cols)), examples.in_chunks(start, stop), origin
        )
        return [factor.ravel(), np.array([float(stop - start)]), origin]

    def merge(left: Summary, right: Summary) -> Summary:
        factor = stack_factors(
            left[0].reshape(-1, n_cols), right[0].reshape(-1, n_cols)
        )
        return [factor.ravel(), left[1] + right[1], left[2]]

    def finalise(_n_rows: int, summary: Summary) -> dict:
        factor, (n_train,), origin = summary
        model = solve_qr_factor(factor.reshape(-1, n_cols), origin, n_train)
        return {
            "n_train": int(n_train),
            "intercept": model.intercept,
            "slopes": model.slopes,
        }

    blocks_df = blocks.table.withColumn(
        "_until", F.col("n_rows") if until_row is None else until_row
    )
    train_blocks = replace(
        blocks,
        table=blocks_df.filter(
            F.col("_until") > greatest("first_row", lit(design.lags))
        ),
    )
    return train_blocks.reduce(
        summarise,
        merge,
        finalise,
        "n_train long, intercept double, slopes array<double>",
    )


def score_blocks(
    blocks: Blocks, models_df: DataFrame, design: LagDesign, from_row: Column
) -> DataFrame:
    """Compute the one-step ``mse`` and ``mae`` of models from ``fit_blocks``, plus the ``no_change_mse`` baseline.

    The metrics cover the ``n_test`` examples whose label and lags all lie at or after ``from_row``.
    """
    lag1_idx = (design.lags - 1) * len(design.columns)

    def summarise(block: Block) -> Summary:
        examples, start, stop = get_block_examples(
            block, design, block["_from"], block["n_rows"]
        )
        sums = np.zeros(4)
        intercept = np.float64(block["intercept"])
        for features, labels in examples.in_chunks(start, stop):
            errors = labels - intercept - features @ block["slopes"]
            baseline_errors = labels - features[:, lag1_idx]
            sums += (
                len(labels),
                errors @ errors,
                abs(errors).sum(),
                baseline_errors @ baseline_errors,
            )
        return [sums]

    def finalise(_n_rows: int, summary: Summary) -> dict:
        n_test, *sums = summary[0]
        means = (total / n_test if n_test else None for total in sums)
        return {
            "n_test": int(n_test),
            **dict(zip(("mse", "mae", "no_change_mse"), means)),
        }

    test_blocks = blocks.join(models_df.withColumn("_from", from_row), F.col("_from"))
    schema = "n_test long, mse double, mae double, no_change_mse double"
    return test_blocks.reduce(
        summarise, lambda left, right: [left[0] + right[0]], finalise, schema
    )


def get_block_examples(
    block: Block, design: LagDesign, from_row: int, until_row: int
) -> tuple[Examples, int, int]:
    """Return a block's examples and the index range of those within the row bounds, excluding labels in the overlap."""
    examples = Examples(design, design.matrix(block))
    row_offset = block["first_row"] - block["n_lead"]
    start = max(count_excess_overlap(block, design.lags), from_row - row_offset)
    return (
        examples,
        start,
        max(min(len(examples), until_row - row_offset - design.lags), start),
    )


def linear_prediction(features: Column) -> Column:
    """Apply the row's ``intercept`` and ``slopes`` to an array that starts with the matching features."""
    terms = transform("slopes", lambda slope, index: slope * features[index])
    return aggregate(terms, F.col("intercept"), lambda acc, term: acc + term)


def coefficients_by_lag(models_df: DataFrame) -> DataFrame:
    """Explode ``fit_ar`` models to one row per ``coefficient``: the intercept at ``lag_no`` 0, then each lag's slope."""
    by_lag = expr(
        "posexplode(array_prepend(reverse(slopes), intercept)) AS (lag_no, coefficient)"
    )
    return models_df.select("*", by_lag).drop("intercept", "slopes")
