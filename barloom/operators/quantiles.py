"""Exact quantiles for series of any size, using distributed selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    count,
    exists,
    expr,
    floor,
    spark_partition_id,
    when,
)

from barloom.columns import KEYS, ColumnNames
from barloom.functions.windows import expanding_window, unbounded_window
from barloom.session import new_work_folder
from barloom.sources.folders import write_table


def exact_quantiles(
    df: DataFrame, col: str, probabilities: Sequence[float], keys: ColumnNames = KEYS
) -> DataFrame:
    """Compute ``n_rows``, the non-null count ``n_values`` and ``quantiles`` (null if there are no values) per series.

    The quantile for probability p is linearly interpolated at position p(n - 1) of the sorted values. Spark's
    ``percentile`` gives the same result but holds a series' distinct values in one task's memory. Here no task
    processes more than one partition's worth of data:

    1. Aggregate to one row per distinct value with its count, combining map-side before the shuffle.
    2. Range-partition those rows into equal-sized cells, and derive each cell's rank range from the counts.
    3. Sort only the few cells that contain a target rank.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(
            f"Shares must lie between 0 and 1, unlike {list(probabilities)}"
        )
    value_counts = df.groupBy(*keys, F.col(col).cast("double").alias("_value")).agg(
        count("*").alias("_count")
    )
    # Range boundaries are sampled, so both passes must read the same materialized cells.
    partitioned = value_counts.repartitionByRange(*keys, "_value").withColumn(
        "_cell", spark_partition_id()
    )
    partitioned = write_table(
        partitioned, new_work_folder(df.sparkSession, "quantiles")
    )

    cell_keys = [*keys, "_cell"]
    non_null_count = expr("IF(_value IS NULL, 0, _count)")
    cell_counts = partitioned.groupBy(*cell_keys).agg(
        F.sum("_count").alias("_rows"), F.sum(non_null_count).alias("_values")
    )
    totals = {"n_rows": F.sum("_rows"), "n_values": F.sum("_values")}
    cell_stats = cell_counts.withColumns(
        {
            name: total.over(unbounded_window(keys, "_cell"))
            for name, total in totals.items()
        }
    )
    cell_stats = cell_stats.withColumn(
        "_before",
        F.sum("_values").over(expanding_window(keys, "_cell")) - F.col("_values"),
    )

    positions = [(F.col("n_values") - 1) * p for p in probabilities]
    target_ranks = array(
        *(round_fn(position) for position in positions for round_fn in (floor, ceil))
    )
    has_target_rank = exists(
        target_ranks,
        lambda rank: (rank - F.col("_before")).between(0, F.col("_values") - 1),
    )
    candidates = partitioned.join(
        cell_stats.filter(has_target_rank | (F.col("n_values") == 0)), cell_keys
    )
    ranked = candidates.withColumn(
        "_until",
        F.col("_before")
        + F.sum(non_null_count).over(expanding_window(cell_keys, "_value")),
    )

    quantiles = []
    for position in positions:
        low, high = (
            F.min(when(F.col("_until") > round_fn(position), F.col("_value")))
            for round_fn in (floor, ceil)
        )
        quantiles.append(
            when(low == high, low).otherwise(
                low + (position - floor(position)) * (high - low)
            )
        )
    return ranked.groupBy(*keys, *totals).agg(array(*quantiles).alias("quantiles"))
