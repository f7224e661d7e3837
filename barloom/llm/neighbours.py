"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard of vectors.

Rows are sharded by id hash, so duplicate vectors do not cause skew. The index is a plain table that can be persisted.
A search pairs every shard with every block of queries, and both are bounded in size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from barloom.llm.arrays import flatten_lists, concat_ranges, runs
from barloom.llm.vantage_tree import KnnSearch, Vectors, build_tree
from barloom.operators.grouped import extend_schema, spread
from barloom.session import truncate_lineage


def build_index(
    vectors: DataFrame, shard_values: int = 1 << 20, leaf_size: int = 64
) -> DataFrame:
    """Index the valid rows of ``vec_id`` and ``embedding``, in shards of about ``shard_values`` vector components.

    A row is invalid if its id is null, or if its vector is null, empty or zero or has a null or non-finite component.
    Valid rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    valid_vectors = truncate_lineage(_filter_valid_vectors(vectors))
    sharded = valid_vectors.withColumn(
        "shard",
        _hash_partition_id(_compute_num_partitions(valid_vectors, shard_values)),
    )

    def index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        points = _to_vectors(shard)
        order, radius = build_tree(points, leaf_size)
        tree = shard.append_column(
            "copy_no", pa.array(_rank_duplicates(points.values))
        ).take(order)
        tree = tree.append_column("position", pa.array(np.arange(len(order))))
        return tree.append_column("radius", pa.array(radius, from_pandas=True))

    schema = extend_schema(
        sharded, sharded.columns, "copy_no long, position long, radius double"
    )
    return truncate_lineage(
        sharded.groupBy("shard", "dimensions").applyInArrow(index_shard, schema)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 1.5,
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` neighbours found per query: ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

    The search is exact when ``relaxation`` is 1. A larger factor prunes more, and the chord distance to each neighbour
    is at most that factor times the distance to the true neighbour of the same rank. Scores are always exact in double
    precision.

    Queries have ``vec_id`` and ``embedding``, and are validated and deduplicated as in ``build_index``. A query never
    matches its own id or a vector of a different dimension, and returns fewer than ``k`` rows if too few candidates
    remain. Ties are broken by the smaller id. If either table is empty, so is the result.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    queries = truncate_lineage(_filter_valid_vectors(queries))
    n_blocks = _compute_num_partitions(queries, block_values)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    result_schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        if not tree.num_rows or not block.num_rows:
            return result_schema.empty_table()
        tree = tree.sort_by("position")
        query_vectors = _to_vectors(block.sort_by("vec_id"))
        # Only the first k of any identical vectors can rank in the top k, plus one more if the query is among them.
        is_eligible = tree["copy_no"].to_numpy() <= k
        top_k = KnnSearch(
            _to_vectors(tree),
            tree["radius"].to_numpy(),
            is_eligible,
            query_vectors,
            k,
            relaxation,
        )
        has_match = np.isfinite(top_k.scores)
        return pa.table(
            [
                query_vectors.ids[has_match.nonzero()[0]],
                top_k.ids[has_match],
                top_k.scores[has_match],
            ],
            schema=result_schema,
        )

    keys = ("shard", "block", "dimensions")
    trees = spread(index.withColumn("block", _explode_partition_ids(n_blocks)), keys)
    blocks = spread(
        queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
            "shard", _explode_partition_ids(n_shards)
        ),
        keys,
    )
    cogrouped = trees.groupBy(*keys).cogroup(blocks.groupBy(*keys))
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved`` (1 if there are none), for tuning ``relaxation``."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    matched = exact.select("query_id", "vec_id").join(
        hits, ["query_id", "vec_id"], "left"
    )
    return matched.agg(
        coalesce(try_divide(count("hit"), count("*")), lit(1.0))
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    deduplicated = valid_vectors.groupBy(
        col("vec_id").cast("long").alias("vec_id")
    ).agg(F.max("embedding").alias("embedding"))
    return deduplicated.withColumn("dimensions", size("embedding"))


def _compute_num_partitions(vectors: DataFrame, values_per_partition: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum("dimensions")).first()[0] or 1) / values_per_partition
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _to_vectors(table: pa.Table) -> Vectors:
    values, _ = flatten_lists(table["embedding"].combine_chunks())
    return Vectors(table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1))


def _rank_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier identical rows for each row."""
    row_keys = values.view(f"V{values[0].nbytes}").ravel()
    order = np.argsort(row_keys, kind="stable")
    ranks = np.empty(len(values), np.int64)
    ranks[order] = concat_ranges(0, runs(row_keys[order])[1])
    return ranks
