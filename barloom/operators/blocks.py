"""Block-wise statistics for series too large for a single task, such as the ticks of a heavily traded instrument.

``split_into_blocks`` splits each series into ordered blocks of bounded size. Each block overlaps the preceding rows by
the maximum lag, so a task can compute every lag locally. ``Blocks.reduce`` then summarizes each block independently and
merges the summaries with a tree reduction. Block boundaries depend only on row numbers, never on partitioning.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from barloom.columns import KEYS, ColumnNames, alias_columns
from barloom.functions.windows import expanding_window, unbounded_window
from barloom.operators.grouped import extend_schema, series_bounds, spread, task_count
from barloom.session import truncate_lineage

BLOCK_ROWS = 32_768

# One row of ``Blocks.table``, with array columns converted to NumPy arrays.
Block = dict[str, object]
Summary = list[np.ndarray]

_MERGE_FAN_IN = 32
_BATCH_VALUES = 1 << 20
# ``monotonically_increasing_id`` stores the row offset in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class Blocks:
    """A materialized ``table`` with one row per series and zero-based ``block_no``.

    Each value column is an array of ``n_lead`` overlap rows followed by the block's own rows, which start at index
    ``first_row`` of the series' ``n_rows``. ``<column>_first``, ``_last`` and ``_mean`` are series-level statistics.
    """

    table: DataFrame
    keys: ColumnNames
    block_rows: int

    def join(self, series_df: DataFrame, from_row: Column) -> "Blocks":
        """Join ``series_df``, which must include ``n_rows``, to the blocks with rows at or after ``from_row``.

        Each series' row is replicated per block, so the join also distributes a long series across tasks.
        """
        block_nos = sequence(
            *(floor(row / self.block_rows) for row in (from_row, F.col("n_rows") - 1))
        )
        replicated = series_df.where(from_row < F.col("n_rows")).withColumn(
            "block_no", explode(block_nos)
        )
        return replace(
            self,
            table=self.table.join(replicated.drop("n_rows"), [*self.keys, "block_no"]),
        )

    def reduce(
        self,
        summarize: Callable[[Block], Summary],
        merge: Callable[[Summary, Summary], Summary],
        finalize: Callable[[int, Summary], Mapping[str, object]],
        result_ddl: str,
    ) -> DataFrame:
        """Reduce each series to one row: its keys, ``n_rows`` and the ``result_ddl`` columns computed by ``finalize``.

        A summary is a list of flat arrays. ``merge`` must be associative and commutative, up to rounding. Each task
        merges its own blocks of a series, then each tree level merges the summaries of 32 tasks, two at a time.
        ``finalize`` receives ``n_rows`` and the merged summary.
        """
        series_cols = [*self.keys, "n_rows"]
        n_tasks = task_count(self.table)

        def reduce_level(
            df: DataFrame, to_summary: Callable[[Block], Summary], is_last: bool
        ) -> DataFrame:
            schema = extend_schema(
                df,
                series_cols,
                result_ddl if is_last else "branch int, summary array<array<double>>",
            )
            arrow_schema = to_arrow_schema(schema)

            def reduce_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                buffer, n_values = [], 0
                for (*key, branch), group in groupby(
                    _rows(batches),
                    lambda row: [*map(row.get, (*series_cols, "branch"))],
                ):
                    summary = reduce(merge, map(to_summary, group))
                    values = (
                        finalize(key[-1], summary)
                        if is_last
                        else {"branch": branch // _MERGE_FAN_IN, "summary": summary}
                    )
                    buffer.append({**dict(zip(series_cols, key)), **values})
                    if (n_values := n_values + sum(map(len, summary))) > _BATCH_VALUES:
                        yield _to_batch(buffer, arrow_schema)
                        buffer, n_values = [], 0
                yield _to_batch(buffer, arrow_schema)

            return df.sortWithinPartitions(*series_cols, "branch").mapInArrow(
                reduce_partition, schema
            )

        repartitioned = spread(self.table, [*self.keys, "block_no"]).withColumn(
            "branch", spark_partition_id()
        )
        summaries = reduce_level(repartitioned, summarize, is_last=False)
        for levels_left in reversed(
            range(math.ceil(math.log2(n_tasks) / math.log2(_MERGE_FAN_IN)))
        ):
            summaries = reduce_level(
                summaries.repartition(*series_cols, "branch"),
                lambda row: row["summary"],
                not levels_left,
            )
        return summaries


def split_into_blocks(
    df: DataFrame,
    cols: ColumnNames,
    overlap: Column | int,
    keys: ColumnNames = KEYS,
    order: ColumnNames = ("ts",),
    block_rows: int = BLOCK_ROWS,
    min_rows: int = 1,
) -> Blocks:
    """Split each series with at least ``min_rows`` into blocks of ``block_rows``, plus ``overlap`` preceding rows.

    ``overlap`` may be an expression over ``n_rows``. Rows with a null in ``cols`` are dropped, and ``order`` must be
    unique within a series. Only the sort shuffles individual rows; later steps shuffle them packed into arrays.
    """
    # Range bounds are sampled, so all downstream steps must read the same materialized runs. A checkpoint is read
    # row by row, whereas Parquet would load thousands of these large rows at once.
    runs = truncate_lineage(
        _sorted_runs(df.dropna(subset=list(cols)), cols, keys, order)
    )
    offsets = (
        _places(runs, cols, keys)
        .where(F.col("n_rows") >= min_rows)
        .withColumn("_overlap", lit(overlap))
    )
    run_start = expr("_row + _shift")
    first_row = F.col("block_no") * block_rows
    last_dependent_row = least(
        run_start + F.col("_size") - 1 + F.col("_overlap"), F.col("n_rows") - 1
    )
    block_nos = sequence(
        floor(run_start / block_rows), floor(last_dependent_row / block_rows)
    )
    start = greatest(first_row - F.col("_overlap") - run_start, lit(0))
    end = first_row + block_rows - run_start
    block_runs = runs.join(offsets, [*keys, "_part"]).withColumn(
        "block_no", explode(block_nos)
    )
    slices = {
        col: F.slice(col, (start + 1).cast("int"), (end - start).cast("int"))
        for col in cols
    }
    stat_cols = [f"{col}_{stat}" for col in cols for stat in ("first", "last", "mean")]
    aggregated = block_runs.groupBy(*keys, "block_no").agg(
        *(F.first(name).alias(name) for name in ("n_rows", "_overlap", *stat_cols)),
        sort_array(collect_list(struct("_row", *alias_columns(slices)))).alias("_runs"),
    )
    metadata = {"first_row": first_row, "n_lead": least(first_row, "_overlap")}
    values = {col: flatten(F.col("_runs")[col]) for col in cols}
    table = aggregated.select(
        *keys, "block_no", "n_rows", *alias_columns(metadata | values), *stat_cols
    )
    return Blocks(truncate_lineage(table), keys, block_rows)


def count_excess_overlap(block: Block, lags: int) -> int:
    """Return the number of overlap rows not needed for ``lags`` lags. Raise ``ValueError`` if there are too few."""
    if block["n_lead"] < min(lags, block["first_row"]):
        raise ValueError(
            f"The blocks overlap by {block['n_lead']} rows, but {lags} are needed"
        )
    return max(block["n_lead"] - lags, 0)


def _sorted_runs(
    df: DataFrame, cols: ColumnNames, keys: ColumnNames, order: ColumnNames
) -> DataFrame:
    """Sort ``df`` and pack its values into one row per series and Arrow batch. ``_row`` is the run's first row ID."""
    sorted_df = df.orderBy(*keys, *order).withColumn(
        "_row", monotonically_increasing_id()
    )
    sorted_df = sorted_df.select(
        *keys, "_row", *(F.col(col).cast("double") for col in cols)
    )
    schema = extend_schema(
        sorted_df, [*keys, "_row"], ", ".join(f"`{col}` array<double>" for col in cols)
    )

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bounds = series_bounds(batch, keys)
            arrays = [pa.ListArray.from_arrays(bounds, batch[col]) for col in cols]
            yield pa.record_batch(
                batch.select([*keys, "_row"]).take(bounds[:-1]).columns + arrays,
                names=schema.names,
            )

    metadata = {"_part": shiftright("_row", _ROW_BITS), "_size": size(cols[0])}
    return sorted_df.mapInArrow(pack_runs, schema).withColumns(metadata)


def _places(runs: DataFrame, cols: ColumnNames, keys: ColumnNames) -> DataFrame:
    """Return series-level statistics and ``_shift``, the offset from row ID to row number, per series and partition.

    The window processes only one row for each sorted partition that a series spans.
    """
    partition_aggs = {"_size": F.sum("_size"), "_row": F.min("_row")}
    window = unbounded_window(keys, "_part")
    rows_before = F.sum("_size").over(expanding_window(keys, "_part")) - F.col("_size")
    series_stats = {
        "n_rows": F.sum("_size").over(window),
        "_shift": rows_before - F.col("_row"),
    }
    for col in cols:
        first, last, mean = (f"{col}_{stat}" for stat in ("first", "last", "mean"))
        partition_aggs[first], partition_aggs[last] = min_by(
            F.col(col)[0], "_row"
        ), max_by(element_at(col, -1), "_row")
        partition_aggs[mean] = F.sum(aggregate(col, lit(0.0), lambda acc, x: acc + x))
        series_stats[first], series_stats[last] = F.first(first).over(window), F.last(
            last
        ).over(window)
        series_stats[mean] = F.sum(mean).over(window) / F.sum("_size").over(window)
    return (
        runs.groupBy(*keys, "_part")
        .agg(*alias_columns(partition_aggs))
        .select(*keys, "_part", *alias_columns(series_stats))
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    def convert_scalar(value: pa.Scalar) -> object:
        if not isinstance(value, pa.ListScalar):
            return value.as_py()
        items = value.values
        return (
            list(map(convert_scalar, items))
            if pa.types.is_list(items.type)
            else items.to_numpy(zero_copy_only=False)
        )

    return (
        dict(zip(batch.schema.names, map(convert_scalar, row)))
        for batch in batches
        for row in zip(*batch.columns)
    )


def _to_batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Convert rows to an Arrow record batch, replacing NaN with null."""
    columns = [
        pa.array([row[field.name] for row in rows], field.type, from_pandas=True)
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)
