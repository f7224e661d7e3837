"""Tests comparing linear models and their backtests with per-fold pseudo-inverse fits."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.brute_force import build_lag_examples
from tests.support import assert_rows, iter_series

PANEL_KEYS_AND_ORDER = (["series_id", "currency"], "price_date")
HOLDOUT_START = "2025-05-01"


def _mean_fold_metrics(folds, min_train: int) -> list[tuple]:
    """Return one row with the valid fold count and mean metrics, or an empty list if no fold is valid."""
    scores = [
        brute_force.regression_metrics(test[1], brute_force.predict_ols(train, test[0]))
        for train, test in folds
        if len(train[1]) >= min_train and len(test[1])
    ]
    return [(len(scores), *np.mean(scores, axis=0))] if scores else []


def _split_train_test(
    values: np.ndarray, is_train: pd.Series, lags: int, n_current: int = 0
) -> tuple:
    return build_lag_examples(values[is_train], lags, n_current), build_lag_examples(
        values[~is_train], lags, n_current
    )


@pytest.mark.plans("stream_forecast_errors")
def test_streamed_forecast_errors(result_of, data_dir, defined):
    expected = []
    for key, bars in iter_series(defined("clean_hourly_bars", data_dir)):
        (features, labels), is_train = (
            build_lag_examples(bars.close_price.to_numpy(), 9),
            (bars.ts[9:] < HOLDOUT_START).to_numpy(),
        )
        if is_train.sum() >= 20 and not is_train.all():
            predictions = brute_force.predict_ols(
                (features[is_train], labels[is_train]), features[~is_train]
            )
            expected.append(
                (
                    *key,
                    len(predictions),
                    bars.ts.max(),
                    *brute_force.regression_metrics(labels[~is_train], predictions)[:2],
                )
            )
    assert_rows(result_of("stream_forecast_errors"), expected)
