"""Grouped map helpers that apply NumPy functions to Spark groups, for the few computations SQL cannot express.

Each function receives one series as a dict of time-ordered arrays, with NaN for null, and yields any number of dicts
of result columns. Scalars expand to constant columns, and NaN is converted back to null. Use these helpers only for
series whose length is bounded by the calendar; aggregate raw feeds first.
"""

from collections.abc import Callable, Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from barloom.columns import ColumnNames

Series = dict[str, np.ndarray]
Results = Iterable[Mapping[str, object]]

_TASKS_PER_CORE = 3


def task_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of ``_TASKS_PER_CORE`` per core."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def spread(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Repartition by ``keys`` with a fixed count, so AQE does not coalesce compute-heavy work into a few tasks.

    Subsequent windows and aggregations on the same keys need no further shuffle.
    """
    return df.repartition(task_count(df), *keys)


def extend_schema(df: DataFrame, cols: ColumnNames, extra_ddl: str) -> StructType:
    """Build a schema from the ``cols`` of ``df``, followed by the fields declared in ``extra_ddl``."""
    fields = [StructField(name, df.schema[name].dataType) for name in cols]
    return StructType(fields + StructType.fromDDL(extra_ddl).fields)


def apply_to_series(
    df: DataFrame,
    func: Callable[[Series], Results],
    result_ddl: str,
    keys: ColumnNames,
    ts: str,
) -> DataFrame:
    """Apply ``func`` to each series and return the keys plus the columns declared in ``result_ddl``."""
    schema = extend_schema(df, keys, result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_group(key, table):
        return _to_table(
            dict(zip(keys, key)), func(_to_series(table, keys, ts)), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def apply_with_settings(
    df: DataFrame,
    settings: DataFrame,
    func: Callable[[Series, list[dict]], Results],
    result_ddl: str,
    keys: ColumnNames,
    ts: str,
) -> DataFrame:
    """Like ``apply_to_series``, but also pass the series' rows of ``settings``, such as its model or its folds.

    The inputs are cogrouped in a shuffle, so nothing is broadcast. Series missing from either side produce no rows.
    """
    schema = extend_schema(df, keys, result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_cogroup(key, series_table, settings_table):
        if not series_table.num_rows or not settings_table.num_rows:
            return arrow_schema.empty_table()
        results = func(_to_series(series_table, keys, ts), _to_rows(settings_table))
        return _to_table(dict(zip(keys, key)), results, arrow_schema)

    n_tasks = task_count(df)
    # ``toDF`` assigns new attribute IDs, avoiding ambiguous columns when both sides derive from the same DataFrame.
    left, right = (
        side.toDF(*side.columns).repartition(n_tasks, *keys).groupBy(*keys)
        for side in (df, settings)
    )
    return left.cogroup(right).applyInArrow(process_cogroup, schema)


def series_bounds(batch: pa.RecordBatch, keys: ColumnNames) -> list[int]:
    """Return each series' start offset, then the batch length. ``batch`` must be non-empty and sorted by ``keys``."""
    key_changed = np.zeros(len(batch) - 1, dtype=bool)
    for col in keys:
        key_changed |= (
            np.diff(batch[col].dictionary_encode(null_encoding="encode").indices) != 0
        )
    return [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]


def drop_nulls(values: np.ndarray) -> np.ndarray:
    """Drop null values, which are represented as NaN."""
    return values[~np.isnan(values)]


def _to_series(table: pa.Table, keys: ColumnNames, ts: str) -> Series:
    table = table.drop_columns(list(keys)).sort_by(ts)
    return {name: table[name].to_numpy() for name in table.column_names}


def _to_rows(table: pa.Table) -> list[dict]:
    """Like ``table.to_pylist()``, but avoid creating an Arrow scalar for each of a model's thousands of parameters."""
    return [
        dict(zip(table.column_names, map(_to_value, row)))
        for row in zip(*table.columns)
    ]


def _to_value(cell: pa.Scalar) -> object:
    if (
        pa.types.is_list(cell.type)
        and cell.is_valid
        and not (values := cell.values).null_count
    ):
        if pa.types.is_integer(values.type) or pa.types.is_floating(values.type):
            return values.to_numpy().tolist()
    return cell.as_py()


def _to_table(
    key: dict[str, pa.Scalar], results: Results, schema: pa.Schema
) -> pa.Table:
    batches = []
    for result in results:
        columns = {**key, **result}
        n_rows = next(
            (
                len(values)
                for values in result.values()
                if isinstance(values, np.ndarray)
            ),
            1,
        )
        arrays = [
            _to_array(columns[field.name], field.type, n_rows) for field in schema
        ]
        batches.append(pa.record_batch(arrays, schema=schema))
    return pa.Table.from_batches(batches, schema).combine_chunks()


def _to_array(values: object, data_type: pa.DataType, n_rows: int) -> pa.Array:
    if isinstance(values, np.ndarray):
        return pa.array(values, data_type, from_pandas=True)
    return pa.repeat(
        (
            values
            if isinstance(values, pa.Scalar)
            else pa.scalar(values, data_type, from_pandas=True)
        ),
        n_rows,
    )
