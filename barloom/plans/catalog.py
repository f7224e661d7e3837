"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barloom.plans import (
    arima,
    backtests,
    daily,
    diagnostics,
    forecasts,
    hourly,
    ingestion,
    model_inputs,
    monthly,
    streams,
    trades,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    ingestion,
    hourly,
    daily,
    monthly,
    trades,
    model_inputs,
    diagnostics,
    backtests,
    arima,
    forecasts,
    streams,
)


def get_all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name and ordered by module."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
