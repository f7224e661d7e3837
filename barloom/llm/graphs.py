"""Undirected graph algorithms on edge tables with ``src`` and ``dst`` columns, using only DataFrame operations.

Skew from high-degree nodes is not a problem: aggregations by node combine map-side, and every join on a node has a
checkpoint on its other side, which lets adaptive query execution split the skewed partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from barloom.session import truncate_lineage, new_work_folder
from barloom.sources.folders import write_table

# The first steps rank nodes by id, which contracts cliques and stars quickly and labels them with their smallest node.
_ORDERED_STEPS = 4


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges with ``src < dst``, dropping self-loops and edges with a null endpoint."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the smallest node in its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each step replaces every node with the node that has
    the lowest hash among itself and its neighbours, so even a long path contracts in a logarithmic number of steps.
    """
    edges = _materialize_edges(canonicalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = truncate_lineage(_select_representatives(edges, len(mappings)))
        for endpoint in ("src", "dst"):
            edges = (
                edges.join(mapping.toDF(endpoint, "leader"), endpoint)
                .withColumn(endpoint, col("leader"))
                .drop("leader")
            )
        edges = _materialize_edges(canonicalize_edges(edges))
        mappings.append(mapping)

    labels = mappings[-1] if mappings else edges.toDF("node", "leader")
    for previous_mapping in reversed(mappings[:-1]):
        composed = previous_mapping.join(
            labels.toDF("leader", "last"), "leader", "left"
        )
        labels = composed.select("node", coalesce("last", "leader").alias("leader"))
    if len(mappings) <= _ORDERED_STEPS:
        return labels.toDF("node", "component")
    labels = truncate_lineage(labels)
    component_ids = truncate_lineage(
        labels.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return labels.join(component_ids, "leader").select("node", "component")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Write the edges to reset size statistics. A checkpoint keeps Spark's estimate, which every step would cube."""
    return write_table(edges, new_work_folder(edges.sparkSession, "edges"))


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        priority = lit(0) if step < _ORDERED_STEPS else xxhash64(endpoint, lit(step))
        return struct(priority.alias("draw"), col(endpoint).alias("node"))

    min_key = F.min(least(sort_key("src"), sort_key("dst")))
    return (
        symmetrize_edges(edges)
        .groupBy(col("src").alias("node"))
        .agg(min_key["node"].alias("leader"))
    )
