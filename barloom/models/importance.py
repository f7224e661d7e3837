"""Feature importance for fitted MLlib models."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    first,
    get,
    isnotnull,
    lead,
    lit,
    nanvl,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from barloom.columns import KEYS, ColumnNames, alias_columns
from barloom.models.mllib_trees import Node, from_model
from barloom.operators.grouped import extend_schema, series_bounds, spread
from barloom.operators.quantiles import exact_quantiles
from barloom.session import truncate_lineage

IMPORTANCE_SCHEMA = "feature string, n_examples long, gain_share double, error_ratio double, median_ratio double"

_PAIR_COLUMNS = ("_values", "_others")


def permutation_importance(
    model: GBTRegressionModel,
    examples: DataFrame,
    feature_names: ColumnNames,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Return one row of importance metrics per feature, from examples with ``features``, ``label`` and ``weight``.

    ``gain_share`` is the feature's fraction of the total split gain in training, which can overrate noisy features.
    ``error_ratio`` is the factor by which the weighted squared error grows when the feature is permuted (Breiman,
    2001): 1 for an irrelevant feature, and null if the baseline error is zero. A few outlier predictions can dominate
    it, so rank features by ``median_ratio``, the median of the per-series ratios.

    Values are permuted within each series, in an order determined only by the timestamps. Examples are not replicated:
    each tree is evaluated once per batch, then re-evaluated only along the splits that a permuted feature can affect.
    """
    roots = from_model(model)
    tree_weights = model.treeWeights
    schema = extend_schema(
        examples, keys, "_place int, _count long, _shuffled_error double, _error double"
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x, x_permuted = (
                batch[col].flatten().to_numpy().reshape(len(batch), -1).T.copy()
                for col in _PAIR_COLUMNS
            )
            predictions, deltas = np.zeros(len(batch)), np.zeros_like(x)
            for root, tree_weight in zip(roots, tree_weights):
                baseline, permuted = _predict_permuted(root, x, x_permuted)
                predictions += tree_weight * baseline
                for feature, values in permuted.items():
                    deltas[feature] += tree_weight * (values - baseline)
            residuals, weights = (
                batch["label"].to_numpy() - predictions,
                batch["weight"].to_numpy(),
            )
            bounds = np.array(series_bounds(batch, keys))
            sums = [
                np.add.reduceat(weights * res**2, bounds[:-1], axis=-1)
                for res in (residuals - deltas, residuals)
            ]
            feature_indices = np.arange(len(x), dtype=np.int32)[:, None]
            starts, *columns = map(
                np.ravel,
                np.broadcast_arrays(
                    bounds[:-1], feature_indices, np.diff(bounds), *sums
                ),
            )
            yield pa.record_batch(
                [*(batch[key].take(starts) for key in keys), *columns],
                names=schema.names,
            )

    window = Window.partitionBy(*keys).orderBy(xxhash64(ts), ts)
    inputs = {
        "label": zeroifnull("label"),
        "weight": zeroifnull(when(isnotnull("label"), F.col("weight"))),
        "_values": vector_to_array(F.col("features")),
    }
    input_df = spread(examples, keys).select(*keys, ts, *alias_columns(inputs))
    paired = input_df.withColumn(
        "_others", coalesce(lead("_values").over(window), first("_values").over(window))
    )
    sums = {name: F.sum(name) for name in ("_count", "_shuffled_error", "_error")}
    by_series = truncate_lineage(
        paired.mapInArrow(score_batches, schema)
        .groupBy(*keys, "_place")
        .agg(*alias_columns(sums))
    )

    ratios = by_series.withColumn(
        "_ratio", _error_ratio(F.col("_shuffled_error"), F.col("_error"))
    )
    medians = exact_quantiles(ratios, "_ratio", [0.5], ["_place"]).selectExpr(
        "_place", "quantiles[0] AS median_ratio"
    )
    aggregations = {
        "feature": get(lit(list(feature_names)), "_place"),
        "n_examples": F.sum("_count"),
        "gain_share": get(lit(model.featureImportances.toArray().tolist()), "_place"),
        "error_ratio": _error_ratio(F.sum("_shuffled_error"), F.sum("_error")),
    }
    return (
        by_series.groupBy("_place")
        .agg(*alias_columns(aggregations))
        .join(medians, "_place")
        .drop("_place")
    )


def _predict_permuted(
    node: Node, x: np.ndarray, x_permuted: np.ndarray
) -> tuple[np.ndarray | float, dict[int, np.ndarray]]:
    """Return a tree's baseline predictions for the feature columns ``x``, and its permuted predictions by feature.

    For each feature the tree splits on, the permuted predictions take only that feature from ``x_permuted``.
    """
    if not node.children:
        return node.value, {}
    (left, left_permuted), (right, right_permuted) = (
        _predict_permuted(child, x, x_permuted) for child in node.children
    )
    goes_left = node.goes_left(x[node.feature])
    left_masks = dict.fromkeys([*left_permuted, *right_permuted], goes_left)
    left_masks[node.feature] = node.goes_left(x_permuted[node.feature])
    permuted = {
        feature: np.where(
            mask, left_permuted.get(feature, left), right_permuted.get(feature, right)
        )
        for feature, mask in left_masks.items()
    }
    return np.where(goes_left, left, right), permuted


def _error_ratio(permuted_error: Column, baseline_error: Column) -> Column:
    return nanvl(try_divide(permuted_error, baseline_error), lit(None))
