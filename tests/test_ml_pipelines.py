"""Tests for the library's transformers and forecasters as MLlib pipeline stages."""

import pytest
from pyspark.ml.tuning import ParamGridBuilder
from barloom.ml.estimators import Autoregression
from barloom.models.boosting import BoostingConfig
from tests.support import collect_column, get_physical_plan, make_hourly_df


def test_param_maps_apply_to_fit_and_transform_without_mutating_stage(spark):
    bars = make_hourly_df(spark, a=[i % 2 + i for i in range(30)])
    estimator = Autoregression(inputCol="x", horizonValue=0)
    ar1_model, ar2_model = estimator.fit(
        bars, ParamGridBuilder().addGrid(estimator.lags, [1, 2]).build()
    )
    assert collect_column(ar1_model.transform(bars), "forecast") != pytest.approx([30])
    extended_forecast = ar2_model.transform(bars, {ar2_model.horizonValue: 2})
    assert collect_column(extended_forecast, "forecast") == pytest.approx([30, 32, 32])
    assert "InArrow" not in get_physical_plan(extended_forecast)
    assert estimator.values("lags") == [9] and ar2_model.values("horizonValue") == [0]


def test_invalid_params_fail_fast():
    with pytest.raises(TypeError, match="no parameter 'lag'"):
        Autoregression(lag=3)
    with pytest.raises(TypeError, match="lags"):
        Autoregression(lags=1.5)
    with pytest.raises(ValueError, match="unit"):
        Autoregression(horizonUnit="m").fit(None)
