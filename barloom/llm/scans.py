"""Group aggregates, prefix sums and row numbers for arbitrarily large groups, using only DataFrame operations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from barloom.columns import ColumnNames
from barloom.session import truncate_lineage


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: tuple[Callable, Column]
) -> DataFrame:
    """Add a column for each ``name=(agg_func, value)`` with the sum, minimum or maximum of ``value`` per ``key``.

    Each group is salted on ``salt_by`` into as many buckets as there are shuffle partitions. Only the partial aggregates
    are combined in one task, then joined back on key and salt. ``df`` is read twice, and null keys form their own group.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)))
    grouped = salted.groupBy(col(key).alias("_key"), col("_salt").alias("_share"))
    partial_aggs = grouped.agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    key_window = Window.partitionBy("_key")
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(key_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    join_condition = col(key).eqNullSafe(col("_key")) & (col("_salt") == col("_share"))
    return salted.join(final_aggs, join_condition).drop("_salt", "_key", "_share")


def with_prefix_sum(
    df: DataFrame,
    value: Column,
    output_col: str,
    by: ColumnNames,
    bucket_by: ColumnNames,
    order_by: ColumnNames,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each ``by`` group, ordered by ``bucket_by`` and ``order_by``.

    One window runs over a group's bucket totals and another within each bucket, so no task processes a whole group.
    ``df`` is read twice, and the ``by`` and ``bucket_by`` columns must not be null.
    """

    def sum_preceding(
        summand: Column, partition_cols: ColumnNames, order_cols: ColumnNames
    ) -> Column:
        frame = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(summand).over(frame), lit(0))

    keys = [*by, *bucket_by]
    offsets = (
        df.groupBy(*keys)
        .agg(F.sum(value).alias(output_col))
        .withColumn(output_col, sum_preceding(col(output_col), by, bucket_by))
    )
    return df.join(offsets, keys).withColumn(
        output_col, col(output_col) + sum_preceding(value, keys, order_by)
    )


def assign_range_partitions(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition and checkpoint ``df``, adding ``_range`` as a balanced bucket column for ``with_prefix_sum``."""
    return truncate_lineage(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )


def with_random_row_number(
    df: DataFrame,
    key: str,
    output_col: str,
    by: ColumnNames = (),
    first: ColumnNames = (),
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by ``first`` and then a hash of the unique ``key``."""
    bucket_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 3
    )
    key_hash = xxhash64(key, lit(output_col))
    hashed = df.withColumns(
        {"_draw": key_hash, "_cell": shiftright(key_hash, 64 - bucket_bits)}
    )
    return with_prefix_sum(
        hashed, lit(1), output_col, by, [*first, "_cell"], ["_draw", key]
    ).drop("_draw", "_cell")
