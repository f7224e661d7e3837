"""ARIMA models for every series in a table, on regular time grids with gaps treated as missing values.

Spark packs each series into one row: the grid ``positions`` and ``values`` of its observations, bounded in length by
the grid size, and the training range, from ``known_from`` (inclusive) to ``known_until`` (exclusive). Observations
outside that range are used only as actuals. Each task processes these rows in batches, which keeps thousands of
short fits cheap.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    coalesce,
    collect_list,
    concat,
    explode,
    expr,
    isnull,
    lit,
    ln,
    posexplode,
    row_number,
    sequence,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.columns import KEYS, ColumnNames, alias_columns
from barloom.functions.distributions import normal_cdf
from barloom.functions.numeric import finite_or_null, floor_fraction
from barloom.models import arima_estimation, arima_inference
from barloom.models.arima_estimation import Order, Sample
from barloom.operators.autocorrelation import Z_95
from barloom.operators.cleaning import impute_mean
from barloom.operators.grids import HOURS, Grid, align_to_grid
from barloom.operators.grouped import extend_schema, spread, task_count
from barloom.operators.reshape import melt
from barloom.operators.residuals import check_residuals
from barloom.session import truncate_lineage

MIN_OBSERVATIONS = 30

# Maximum padded observations per chunk of series fitted together, which bounds the size of the Kalman filter arrays.
_CHUNK_OBSERVATIONS = 48_000
# Approximate total window hours per rolling backtest task, since a task's windows reach Python in a single batch.
_TASK_OBSERVATIONS = 200_000


def _pack_grid_rows(
    aligned: DataFrame, targets: Mapping[str, str], keys: ColumnNames
) -> DataFrame:
    # Replace nulls with NaN: collect_list skips nulls, which would misalign the values and their positions.
    value_arrays = [
        collect_list(coalesce(col, lit(np.nan))).alias(col) for col in targets.values()
    ]
    group_cols = [*keys, "origin", "n_grid"]
    packed = aligned.groupBy(*group_cols).agg(
        collect_list("position").alias("positions"), *value_arrays
    )
    return melt(packed, [*group_cols, "positions"], targets, "target", "values")


def pack_series(
    df: DataFrame,
    targets: Mapping[str, str],
    grid: Grid = HOURS,
    train_fraction: float = 1.0,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Return one row per series and ``target: column`` pair, with the grid's ``origin`` and size ``n_grid``.

    The first ``train_fraction`` of the grid is the training range.
    """
    packed = _pack_grid_rows(
        align_to_grid(df.select(*keys, ts, *targets.values()), grid, keys, ts),
        targets,
        keys,
    )
    train_bounds = {
        "known_from": lit(0).cast("long"),
        "known_until": floor_fraction(F.col("n_grid"), train_fraction),
    }
    return spread(packed.withColumns(train_bounds), [*keys, "target"])


def _iter_samples(
    batch: pa.RecordBatch, start: str = "known_from", stop: str = "known_until"
) -> Iterator[Sample]:
    """Yield each row's observations from ``start`` (inclusive) to ``stop`` (exclusive), sorted by position."""
    for positions, values, lower, upper in zip(
        batch["positions"], batch["values"], batch[start], batch[stop]
    ):
        positions = positions.values.to_numpy()
        values = values.values.to_numpy()
        indices = np.flatnonzero(
            (positions >= lower.as_py())
            & (positions < upper.as_py())
            & ~np.isnan(values)
        )
        indices = indices[np.argsort(positions[indices], kind="stable")]
        yield Sample(positions[indices], values[indices])


def _map_packed_rows(
    packed: DataFrame,
    passthrough_cols: ColumnNames,
    result_ddl: str,
    compute: Callable[[pa.RecordBatch, list[Sample]], list[dict]],
    predicate: Callable[[np.ndarray], object] = len,
) -> DataFrame:
    """Return ``passthrough_cols`` and the ``compute`` results for rows whose training values satisfy ``predicate``."""
    schema = extend_schema(packed, passthrough_cols, result_ddl)
    result_schema = to_arrow_schema(StructType.fromDDL(result_ddl))

    def process_batches(batches):
        for batch in batches:
            samples = {
                row: sample
                for row, sample in enumerate(_iter_samples(batch))
                if predicate(sample.values)
            }
            # Group rows of similar length to minimize padding.
            remaining = sorted(samples, key=lambda row: -len(samples[row].values))
            while remaining:
                chunk_size = max(
                    1, _CHUNK_OBSERVATIONS // len(samples[remaining[0]].values)
                )
                rows, remaining = remaining[:chunk_size], remaining[chunk_size:]
                chunk = batch.take(rows)
                results = pa.RecordBatch.from_pylist(
                    compute(chunk, [samples[row] for row in rows]), result_schema
                )
                yield pa.record_batch(
                    chunk.select(passthrough_cols).columns + results.columns,
                    names=schema.names,
                )

    return packed.mapInArrow(process_batches, schema)


def fit_arima(packed: DataFrame, order: Order, keep_all: bool = False) -> DataFrame:
    """Fit each row by maximum likelihood, adding ``n_obs``, ``params``, ``log_likelihood`` and ``converged``.

    ``params`` holds the mean (0 if d is 1), the AR coefficients, the MA coefficients (positive sign convention) and
    the noise variance. Rows with fewer than 30 training values, or constant ones, are dropped unless ``keep_all``.
    A row that cannot be fitted gets zero coefficients instead of failing the job.
    """

    def should_fit(values: np.ndarray) -> bool:
        return (
            len(values) > 0
            if keep_all
            else len(values) >= MIN_OBSERVATIONS and values.min() < values.max()
        )

    result_ddl = (
        "n_obs long, params array<double>, log_likelihood double, converged boolean"
    )
    return _map_packed_rows(
        packed,
        packed.columns,
        result_ddl,
        lambda _, samples: arima_estimation.estimate(samples, order),
        should_fit,
    )


def compare_orders(
    packed: DataFrame, orders: Sequence[Order], keys: ColumnNames = KEYS
) -> DataFrame:
    """Fit every ``arima_order`` to each packed row and report its ``aic``, ``bic``, ``hqic`` and ``aic_rank``.

    To make orders with and without differencing comparable, ``log_likelihood`` is always conditional on the first
    training value, and ``params`` is padded to two AR and two MA coefficients. AIC ties favor fewer parameters.
    """
    fits = []
    for order in orders:
        order_cols = {
            "arima_order": lit(f"{order.p},{order.d},{order.q}"),
            "n_params": lit(order.p + order.q + 2 - order.d),
            "log_likelihood": F.col("log_likelihood")
            - (0 if order.d else _first_log_density()),
        }
        fits.append(
            fit_arima(packed, order)
            .withColumn("params", _padded_params(order))
            .withColumns(order_cols)
        )
    penalties = {"aic": "2", "bic": "ln(n_obs - 1)", "hqic": "2 * ln(ln(n_obs - 1))"}
    criteria = [
        f"n_params * {penalty} - 2 * log_likelihood AS {name}"
        for name, penalty in penalties.items()
    ]
    columns = [
        *keys,
        "target",
        "arima_order",
        "n_obs",
        "params",
        "log_likelihood",
        *criteria,
        "n_params",
    ]
    rank = row_number().over(
        Window.partitionBy(*keys, "target").orderBy(asc_nulls_last("aic"), "n_params")
    )
    return (
        reduce(DataFrame.union, fits)
        .selectExpr(*columns)
        .withColumn("aic_rank", rank)
        .drop("n_params")
    )


def _padded_params(order: Order) -> Column:
    """Zero-pad ``params`` to two AR and two MA coefficients."""
    terms = F.slice("params", 2, order.p), F.slice("params", 2 + order.p, order.q)
    ar, ma = (
        F.slice(concat(coefficients, lit([0.0, 0.0])), 1, 2) for coefficients in terms
    )
    return concat(F.slice("params", 1, 1), ar, ma, F.slice("params", -1, 1))


def _first_log_density() -> Column:
    """Return the log density of a row's first training value under its stationary ARMA(2, 2) distribution."""
    mean, ar1, ar2, ma1, ma2, sigma2 = (F.col("params")[i] for i in range(6))
    ar_variance = try_divide(
        sigma2 * (1 - ar2), (1 + ar2) * (1 - ar2 - ar1) * (1 - ar2 + ar1)
    )
    lag1 = try_divide(ar1, 1 - ar2)
    variance = ar_variance * (
        1 + ma1**2 + ma2**2 + 2 * ma1 * (1 + ma2) * lag1 + 2 * ma2 * (ar1 * lag1 + ar2)
    )
    observations_sql = "filter(arrays_zip(positions, `values`), seen -> seen.positions >= known_from AND NOT isnan(seen.`values`))"
    deviation = array_min(expr(observations_sql))["values"] - mean
    return -(ln(2 * math.pi * variance) + try_divide(deviation**2, variance)) / 2


def coefficient_table(
    fitted: DataFrame, order: Order, keys: ColumnNames = KEYS, observed: bool = False
) -> DataFrame:
    """Return the ``estimate``, ``std_error``, z-test against zero and 95% confidence interval per model and ``term``.

    Standard errors use the outer products of the scores or, if ``observed``, the Hessian of the log-likelihood. They
    are null when the parameters are not identifiable, such as when an AR and an MA root cancel. They are still reported
    for roots near the unit circle, but the tests' normal approximation is poor there.
    """

    def compute_std_errors(chunk: pa.RecordBatch, samples: list[Sample]) -> list[dict]:
        std_errors = arima_inference.standard_errors(
            samples, np.array(chunk["params"].to_pylist()), order, observed
        )
        return [{"errors": row_errors} for row_errors in std_errors]

    model_keys = [*keys, "target"]
    with_errors = _map_packed_rows(
        fitted,
        [*model_keys, "n_obs", "params"],
        "errors array<double>",
        compute_std_errors,
    )
    terms = with_errors.select(
        "*",
        posexplode(lit(arima_inference.get_param_names(order))).alias("place", "term"),
    )
    estimate_exprs = (
        f"params[place + {order.d}] AS estimate",
        "nanvl(errors[place], NULL) AS std_error",
    )
    estimate = F.col("estimate")
    std_error = F.col("std_error")
    test_cols = {
        "z_stat": try_divide(estimate, std_error),
        "p_value": 2 * normal_cdf(-F.abs(try_divide(estimate, std_error))),
        "ci_low": estimate - Z_95 * std_error,
        "ci_high": estimate + Z_95 * std_error,
    }
    return terms.selectExpr(*model_keys, "term", "n_obs", *estimate_exprs).select(
        "*", *alias_columns(test_cols)
    )


def standardized_errors(
    fitted: DataFrame, order: Order, keys: ColumnNames = KEYS
) -> DataFrame:
    """Return the standardized one-step ``error`` per model and training value, indexed by ``error_no``.

    The standard deviation used for scaling grows across a gap, so under the model the errors stay i.i.d. N(0, 1).
    """

    def compute_errors(chunk: pa.RecordBatch, samples: list[Sample]) -> list[dict]:
        errors = arima_inference.standardized_errors(
            samples, np.array(chunk["params"].to_pylist()), order
        )
        return [{"errors": row_errors} for row_errors in errors]

    with_errors = _map_packed_rows(
        fitted, [*keys, "target"], "errors array<double>", compute_errors
    ).repartition(*keys, "target")
    errors = with_errors.selectExpr(
        *keys, "target", "posexplode(errors) AS (error_no, error)"
    )
    return errors.withColumn("error", finite_or_null("error"))


def residual_checks(
    fitted: DataFrame, order: Order, keys: ColumnNames = KEYS
) -> DataFrame:
    """Run ``check_residuals`` on each model's ``standardized_errors``, padding ``params`` as in ``compare_orders``."""
    model_keys = [*keys, "target"]
    checks = check_residuals(
        standardized_errors(fitted, order, keys), "error", model_keys, "error_no"
    ).drop("n_errors")
    summary_cols = {
        "n_errors": F.col("n_obs") - order.d,
        "params": _padded_params(order),
    }
    return fitted.select(*model_keys, *alias_columns(summary_cols)).join(
        checks, model_keys, "left"
    )


def arima_predict(
    fitted: DataFrame, order: Order, start: Column, stop: Column, grid: Grid = HOURS
) -> DataFrame:
    """Return one row per model and grid ``position`` in ``[start, stop)``, with its timestamp ``ts``.

    ``prediction`` is the conditional mean given the training values before that position. ``last_known`` is the
    final value in the training range. ``actual`` is null in a gap.
    """

    def predict(chunk: pa.RecordBatch, samples: list[Sample]) -> list[dict]:
        starts = chunk["_start"].to_numpy()
        target_positions = list(map(np.arange, starts, chunk["_stop"].to_numpy()))
        means = arima_estimation.predict(
            samples, np.array(chunk["params"].to_pylist()), target_positions, order
        )
        results = []
        for sample, actual_sample, start_pos, mean in zip(
            samples, _iter_samples(chunk, "_start", "_stop"), starts, means
        ):
            actual = np.full(len(mean), np.nan)
            actual[actual_sample.positions - start_pos] = actual_sample.values
            results.append(
                {
                    "last_known": sample.values[-1],
                    "actuals": actual,
                    "predictions": mean,
                }
            )
        return results

    passthrough_cols = [
        col for col in fitted.columns if col not in ("positions", "values")
    ]
    with_bounds = fitted.withColumns(
        {"_start": start.cast("long"), "_stop": stop.cast("long")}
    )
    result_ddl = "last_known double, actuals array<double>, predictions array<double>"
    return (
        _map_packed_rows(
            with_bounds, [*passthrough_cols, "_start"], result_ddl, predict
        )
        .selectExpr(
            "*", "posexplode(arrays_zip(actuals, predictions)) AS (_offset, _pair)"
        )
        .selectExpr(
            *passthrough_cols,
            "last_known",
            "_start + _offset AS position",
            "nanvl(_pair.actuals, NULL) AS actual",
            "nanvl(_pair.predictions, NULL) AS prediction",
        )
        .withColumn("ts", grid.time_at(F.col("origin"), F.col("position")))
    )


def arima_fitted(fitted: DataFrame, order: Order, grid: Grid = HOURS) -> DataFrame:
    """Return in-sample one-step predictions and ``residual``, including gaps. Skip the first position if d is 1."""
    predictions = arima_predict(
        fitted, order, F.col("known_from") + order.d, F.col("known_until"), grid
    )
    return predictions.withColumn("residual", expr("actual - prediction"))


def arima_forecast(
    fitted: DataFrame,
    order: Order,
    steps: Column | int | None = None,
    grid: Grid = HOURS,
) -> DataFrame:
    """Forecast ``steps`` positions past the training range (default: the rest of the grid), numbered by ``step_no``."""
    start = F.col("known_until")
    forecasts = arima_predict(
        fitted, order, start, F.col("n_grid") if steps is None else start + steps, grid
    )
    numbered = forecasts.withColumn("step_no", expr("int(position - known_until + 1)"))
    return numbered.withColumnRenamed("prediction", "forecast")


def rolling_origin_backtest(
    df: DataFrame,
    col: str,
    order: Order,
    train_fraction: float = 0.98,
    window: int = 240,
    horizon: int = 250,
    fill_gaps: bool = True,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> DataFrame:
    """Refit at each forecast origin on the preceding ``window`` grid hours, and forecast the origin's hour.

    Origins are the hours after the first ``train_fraction`` of the grid that leave room for a full ``horizon``.
    An origin in a gap is imputed with the mean ``actual`` of the series' other origins, or dropped if ``fill_gaps``
    is false. Each window is a separate row, so even a single series is parallelized across tasks.
    """
    first_origin = floor_fraction(F.col("n_grid"), train_fraction)
    last_origin = F.col("n_grid") - horizon
    aligned = align_to_grid(df.select(*keys, ts, col), HOURS, keys, ts)
    recent = aligned.where(
        F.col("position").between(first_origin - window, last_origin)
        & (first_origin <= last_origin)
    )
    packed = truncate_lineage(_pack_grid_rows(recent, {col: col}, keys))
    n_windows = packed.agg(F.sum(last_origin - first_origin + 1)).first()[0] or 0
    n_tasks = max(task_count(df), math.ceil(n_windows * window / _TASK_OBSERVATIONS))
    origins = packed.withColumn(
        "known_until", explode(sequence(first_origin, last_origin))
    )
    windows = origins.withColumn("known_from", F.col("known_until") - window)
    window_filter = (
        "filter({}, (entry, at) -> positions[at] BETWEEN known_from AND known_until)"
    )
    windows = windows.withColumns(
        {
            name: expr(window_filter.format(f"`{name}`"))
            for name in ("positions", "values")
        }
    )
    # Materialize the fits so each task needs one Python worker; fitting and forecasting in one stage would need two.
    fitted = truncate_lineage(
        fit_arima(windows.repartition(n_tasks, *keys, "known_until"), order)
    )
    forecasts = arima_forecast(fitted, order, steps=1).select(
        *keys,
        "ts",
        "n_obs",
        isnull("actual").alias("is_gap"),
        "actual",
        "params",
        "forecast",
    )
    return (
        impute_mean(forecasts, "actual", keys).drop("actual_filled")
        if fill_gaps
        else forecasts.where("NOT is_gap")
    )
