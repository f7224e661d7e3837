"""Test the input rows used to initialize a close price forecast."""

import re

import pytest
from pyspark.sql.functions import col, isnull

from barloom.columns import BAR_VALUES, INDICATORS
from barloom.forecasters.close import CloseForecaster
from barloom.operators.features import (
    VOLUME_CALENDAR_FEATURES,
    add_scaled_calendar_features,
)
from barloom.operators.horizons import forecast_horizon
from barloom.operators.indicators import STATE_COLUMN
from tests.support import assert_same_rows, get_physical_plan, make_hourly_df


@pytest.fixture
def bars(spark):
    df = make_hourly_df(spark, short=range(5), long=range(800))
    return df.withColumns(dict.fromkeys((*BAR_VALUES, *INDICATORS), col("x"))).drop("x")


def test_history_window_inputs_exclude_calendar_and_state_columns(bars):
    plan = get_physical_plan(
        CloseForecaster(lags=3)._latest_and_future(bars, forecast_horizon(bars))
    )
    window_inputs = re.findall(r"\) Window\nInput (.*)", plan)
    assert window_inputs
    assert not re.findall(f"{STATE_COLUMN}|hour_sin|dow_0", "".join(window_inputs))


def test_calendar_scaling_is_fitted_on_full_history_without_future_rows(bars):
    future = forecast_horizon(bars)
    columns = ["series_id", "ts", *VOLUME_CALENDAR_FEATURES]
    result = (
        CloseForecaster(lags=3)
        ._latest_and_future(bars, future)
        .select(columns)
        .toPandas()
    )
    reference = add_scaled_calendar_features(
        bars.unionByName(future, allowMissingColumns=True), learn_on=isnull("step_no")
    )
    assert len(result) == 2 * (3 + 25)
    assert_same_rows(
        result,
        reference.select(columns).toPandas().merge(result[columns[:2]]),
        rtol=0,
        atol=0,
    )
