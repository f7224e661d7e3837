"""Helpers for building small inputs and comparing tables."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

START = datetime(2024, 1, 1)
# Cartesian and nested loop joins, single-partition shuffles, and row-at-a-time Python UDFs.
UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
)


def hour(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after ``START``, which is a Monday."""
    return START + timedelta(hours=offset)


def make_hourly_df(spark: SparkSession, **series: list) -> DataFrame:
    """Build a DataFrame of ``series_id``, ``ts`` and ``x`` with one hourly series per keyword argument."""
    rows = [
        (name, hour(i), None if value is None else float(value))
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows[::-1], "series_id string, ts timestamp_ntz, x double"
    )


def collect_column(df: DataFrame, name: str, *order: str) -> list:
    """Collect one column's values, ordered by ``series_id`` and ``ts`` by default."""
    return [row[name] for row in df.orderBy(*(order or ("series_id", "ts"))).collect()]


@contextmanager
def side_by_side(
    compute: Callable[[str], object], names: list[str]
) -> Iterator[Callable[[str], object]]:
    """Run ``compute`` concurrently for all names and yield a function that waits for a result by name.

    On small tables, running one job at a time leaves cores idle.
    """
    pool = ThreadPoolExecutor(4)
    try:
        futures = {name: pool.submit(compute, name) for name in names}
        yield lambda name: futures[name].result()
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_scalable(df: DataFrame) -> DataFrame:
    """Assert that the physical plan contains no known unscalable patterns, then return ``df``."""
    assert not re.findall("|".join(UNSCALABLE_PLAN_PATTERNS), get_physical_plan(df))
    return df


def to_pandas(table: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a Spark or Arrow table to pandas, with dates as timestamps. Return pandas input unchanged."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return (
        table.to_pandas(date_as_object=False) if isinstance(table, pa.Table) else table
    )


def iter_series(
    table: pd.DataFrame, keys=("series_id",), order: str = "ts"
) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Iterate over the key and sorted rows of each series."""
    return iter(table.sort_values(order).groupby(list(keys)))


def _is_numeric(values: pd.Series) -> bool:
    return values.dtype.kind == "f" or isinstance(values.iloc[0], np.ndarray | list)


def assert_same_rows(actual, expected, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order and comparing floats with tolerance."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if actual.empty:
        return
    numeric_cols = [
        col for col in actual if _is_numeric(actual[col]) or _is_numeric(expected[col])
    ]
    exact_cols = [col for col in actual if col not in numeric_cols]
    actual, expected = (
        table.sort_values(exact_cols, ignore_index=True) for table in (actual, expected)
    )
    for col in exact_cols:
        assert actual[col].tolist() == expected[col].tolist(), col
    for col in numeric_cols:
        values = (
            np.array(table[col].tolist(), dtype=float) for table in (actual, expected)
        )
        np.testing.assert_allclose(*values, rtol=rtol, atol=atol, err_msg=col)


def assert_rows(actual, expected: list[tuple], **tolerance: float) -> None:
    """Run ``assert_same_rows`` against a non-empty list of tuples in the table's column order."""
    actual = to_pandas(actual)
    assert expected
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), **tolerance
    )
