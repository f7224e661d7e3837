"""Compare partial retraining with full retraining, and permutation importance with a loop-based reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, xxhash64
from barloom.jobs.upkeep import retrain_stale_models
from barloom.models.boosting import BoostingConfig
from barloom.models.importance import permutation_importance
from barloom.plans import inputs
from barloom.sources.folders import write_table
from tests.support import assert_rows, iter_series, hour, assert_scalable, to_pandas


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("upkeep")


@pytest.fixture(scope="module")
def enriched(spark, awkward_dir, folder):
    return write_table(
        inputs.load_enriched_bars(spark, awkward_dir), str(folder / "enriched")
    )


def _index_models_by_target(models) -> dict[tuple, dict]:
    return {
        (row["series_id"], row["target"]): row for row in models.toArrow().to_pylist()
    }


def test_permutation_importance_matches_reference_implementation(spark):
    names = ["strong", "weak", "unused"]
    values = np.random.default_rng(8).normal(size=(61, 3)) * [1, 1, 0]
    rows = [
        (str(i // 30), hour(i), Vectors.dense(x), float(x @ [3, 1, 0]), 1.0 + i)
        for i, x in enumerate(values)
    ]
    train_df = spark.createDataFrame(
        rows, ["series_id", "ts", "features", "label", "weight"]
    )
    model = GBTRegressor(maxIter=2, maxDepth=3, seed=0).fit(train_df)

    def compute_weighted_sse(series: pd.DataFrame, feature_index: int | None) -> float:
        features = np.stack(series.features)
        if feature_index is not None:
            features[:, feature_index] = np.roll(features[:, feature_index], -1)
        return (
            series.weight
            @ (series.label - [model.predict(Vectors.dense(x)) for x in features]) ** 2
        )

    reference_df = train_df.withColumns(
        {"features": vector_to_array(col("features")), "ring": xxhash64("ts")}
    )
    groups = [
        series for _, series in iter_series(to_pandas(reference_df), order="ring")
    ]
    baseline, *errors = (
        np.array([compute_weighted_sse(series, i) for series in groups])
        for i in (None, 0, 1, 2)
    )
    ratios = np.sum(errors, axis=1) / baseline.sum()
    medians = np.median(errors / baseline, axis=1)
    expected = [
        (name, 61, model.featureImportances[i], ratios[i], medians[i])
        for i, name in enumerate(names)
    ]
    assert_rows(
        assert_scalable(permutation_importance(model, train_df, names)), expected
    )
    assert ratios[0] > ratios[1] > ratios[2] == 1
