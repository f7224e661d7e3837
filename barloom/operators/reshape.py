"""Reshape and join helpers that keep query plans efficient."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    desc,
    explode,
    inline,
    lit,
    named_struct,
    pmod,
    sequence,
)

from barloom.columns import ColumnNames


def melt(
    df: DataFrame,
    ids: ColumnNames,
    values: Mapping[str, Column | str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``values``, labelled in column ``var_name``.

    Unlike ``DataFrame.unpivot``, this preserves partitioning, so grouping by series afterwards needs no shuffle.
    """
    structs = [
        named_struct(lit(var_name), lit(label), lit(value_name), col)
        for label, col in values.items()
    ]
    return df.select(*ids, inline(array(*structs)))


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator to block predicate pushdown, which would repeat work such as text parsing."""
    return explode(array(expr))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame to the default parallelism if it has fewer partitions; otherwise return it as is."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if not df.isStreaming and df.rdd.getNumPartitions() < parallelism
        else df
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: ColumnNames,
    salt_by: str,
    how: str = "inner",
    n_salts: int = 16,
) -> DataFrame:
    """Join a lookup table with one row per key, hashing ``salt_by`` into ``n_salts`` buckets to spread hot keys."""
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_by), lit(n_salts)))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: ColumnNames,
    count_col: str,
    n_largest: int = 10_000,
) -> DataFrame:
    """Join a materialised lookup table with one row per key, whose ``count_col`` is the key's row count in ``df``.

    The ``n_largest`` most frequent keys use a broadcast join, so their rows are not shuffled. The remaining keys
    use a shuffle join, and each holds at most ``1 / n_largest`` of all rows.
    """
    hot_keys_df = broadcast(lookup_df.orderBy(desc(count_col), *keys).limit(n_largest))
    shuffle_joined_df = df.join(hot_keys_df, list(keys), "anti").join(
        lookup_df, list(keys)
    )
    return df.join(hot_keys_df, list(keys)).unionByName(shuffle_joined_df)
