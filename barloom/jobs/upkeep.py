"""Maintenance jobs for saved models: retraining stale models and computing the shared model's feature importance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, when

from barloom.columns import alias_columns
from barloom.forecasters.base import DEFAULT_MODEL_NAME, load_model, save_model
from barloom.forecasters.close import CloseForecaster
from barloom.forecasters.shared_close import SharedCloseForecaster
from barloom.jobs.forecasting import SHARED_MODEL_NAME
from barloom.models.importance import IMPORTANCE_SCHEMA, permutation_importance
from barloom.operators.features import is_usable
from barloom.session import new_work_folder, wide_expressions
from barloom.sources.folders import write_table

# About one month of bars for a market that trades 24 hours a day.
STALENESS_THRESHOLD_BARS = 500


def retrain_stale_models(
    enriched: DataFrame,
    models_dir: str,
    new_name: str,
    name: str = DEFAULT_MODEL_NAME,
    staleness_threshold: int = STALENESS_THRESHOLD_BARS,
) -> DataFrame:
    """Load the close models ``name``, fit only the stale or missing ones, and save the result as ``new_name``.

    The existing models are unchanged and can keep serving. Returns each series' ``action``: "refitted" if it has at
    least ``staleness_threshold`` new usable bars, "added" if it had no models, "too_short" if it still has too little
    data to train on, and otherwise "kept", even if it no longer has any bars. ``trained_until`` and ``valid_ratio``
    describe its close model in ``new_name``.
    """
    if new_name == name:
        raise ValueError(
            f"The new models need another name than {name!r}, whose folder they are read from"
        )
    spark = enriched.sparkSession
    forecaster = CloseForecaster()
    old_models = load_model(forecaster, spark, models_dir, name)
    folder = new_work_folder(spark, "retraining")
    actions = write_table(
        _plan_retrain_actions(
            enriched, old_models, forecaster.min_rows, staleness_threshold
        ),
        f"{folder}/actions",
    )

    to_train = actions.filter("action IN ('added', 'refitted')")
    new_models = forecaster.fit(
        write_table(enriched.join(to_train, "series_id", "semi"), f"{folder}/bars")
    )
    save_model(
        forecaster,
        old_models.join(to_train, "series_id", "anti").unionByName(new_models),
        models_dir,
        new_name,
    )
    close_models = load_model(forecaster, spark, models_dir, new_name).filter(
        "target = 'close'"
    )
    return actions.join(
        close_models.select("series_id", "trained_until", "valid_ratio"),
        "series_id",
        "left",
    )


def compute_shared_feature_importance(
    enriched: DataFrame, models_dir: str, name: str = SHARED_MODEL_NAME
) -> DataFrame:
    """Compute ``permutation_importance`` for the saved shared model on the last 20% of each series' examples.

    Returns an empty DataFrame if the model had no training data.
    """
    model = load_model(SharedCloseForecaster(), enriched.sparkSession, models_dir, name)
    if not model.n_pooled:
        return enriched.sparkSession.createDataFrame([], IMPORTANCE_SCHEMA)
    featurizer, assembler, regressor = model.pipeline.stages
    holdout = SharedCloseForecaster(model.lags).frames(enriched).filter("NOT is_train")
    with wide_expressions(enriched.sparkSession):
        return permutation_importance(
            regressor,
            assembler.transform(featurizer.transform(holdout)),
            assembler.getInputCols(),
        )


def _plan_retrain_actions(
    enriched: DataFrame, models: DataFrame, min_rows: int, staleness_threshold: int
) -> DataFrame:
    cutoffs = models.filter("target = 'close'").select("series_id", "trained_until")
    has_models = isnotnull("trained_until")
    has_enough_rows = col("n_rows") >= min_rows
    is_new = is_usable() & (~has_models | (col("ts") > col("trained_until")))
    count_cols = {"n_rows": count_if(is_usable()), "n_new_bars": count_if(is_new)}
    bar_counts = (
        enriched.join(cutoffs, "series_id", "left")
        .groupBy(*cutoffs.columns)
        .agg(*alias_columns(count_cols))
    )
    series_stats = (
        bar_counts.drop("trained_until")
        .join(cutoffs, "series_id", "full")
        .fillna(0, list(count_cols))
    )
    action = (
        when(~has_models, when(has_enough_rows, "added").otherwise("too_short"))
        .when(has_enough_rows & (col("n_new_bars") >= staleness_threshold), "refitted")
        .otherwise("kept")
    )
    return series_stats.select("series_id", action.alias("action"), *count_cols)
