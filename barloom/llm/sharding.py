"""Equal-sized shards that co-locate linked documents, via balanced label propagation using only DataFrame operations.

The method follows Ugander and Backstrom (2013). Linked documents are initially grouped by the lowest id in their
neighbourhood. In each sweep, a document proposes a move to the shard with most of its neighbours. Quotas accept moves
that respect shard capacity: moves around a cycle of shards cancel out, and a chain of moves may end at a shard with
spare capacity. Unlinked documents do not affect the edge cut, so they fill the remaining capacity.
"""

import json
from collections.abc import Mapping
from itertools import accumulate, count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    from_json,
    least,
    lit,
    max_by,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from barloom.llm.graphs import symmetrize_edges, canonicalize_edges
from barloom.llm.scans import (
    assign_range_partitions,
    with_random_row_number,
    with_prefix_sum,
)
from barloom.llm.tables import digest, coalesce_text
from barloom.session import truncate_lineage

Route = tuple[int, int]


def link_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Link each duplicate to the first document with the same text (n - 1 links for n copies). Null counts as empty."""
    digests = truncate_lineage(
        docs.select(col("doc_id").alias("src"), digest(coalesce_text()).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("src").alias("dst"), F.count("*").alias("copies")
    )
    return (
        digests.join(truncate_lineage(groups.filter("copies > 1")), "digest")
        .filter("src != dst")
        .select("src", "dst")
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, shards: int = 8, max_sweeps: int | None = None
) -> DataFrame:
    """Assign each ``doc_id`` a ``shard`` and a ``slot``, its zero-based position in the shard in pseudorandom order.

    Shard sizes differ by at most one, so a connected component larger than a shard is split. Iteration stops when
    neither an even nor an odd sweep reduces the edge cut, or after ``max_sweeps`` if set, and the best assignment is
    returned. Ties are broken by id hashes, so the result is deterministic.

    ``links`` has the id columns ``src`` and ``dst``. Direction, duplicates, self-loops and links to null or unknown ids
    are ignored. Only ``doc_id`` is read from ``docs``: null ids are dropped, duplicate ids count once, and empty input
    produces empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    ids = truncate_lineage(docs.select("doc_id").dropna().distinct())
    valid_links = links.join(ids.toDF("src"), "src", "left_semi").join(
        ids.toDF("dst"), "dst", "left_semi"
    )
    edges = truncate_lineage(
        symmetrize_edges(canonicalize_edges(valid_links)).toDF("doc_id", "neighbour")
    )
    linked = truncate_lineage(
        edges.groupBy("doc_id").agg(least("doc_id", F.min("neighbour")).alias("lowest"))
    )
    sizes = _balanced_shard_sizes(linked.count(), shards)
    spare_capacity = [
        capacity - used
        for capacity, used in zip(_balanced_shard_sizes(ids.count(), shards), sizes)
    ]

    # This ordering keeps documents with the same lowest neighbour contiguous, so groups split only at shard boundaries.
    partitioned = assign_range_partitions(
        linked.withColumn("draw", xxhash64("lowest")), "draw", "doc_id"
    )
    numbered = with_prefix_sum(
        partitioned, lit(1), "turn", [], ["_range"], ["draw", "doc_id"]
    )
    assignment, spare_capacity = _propagate_labels(
        truncate_lineage(numbered.select("doc_id", _shard_for_row_number(sizes))),
        edges,
        spare_capacity,
        max_sweeps,
    )

    unlinked = with_random_row_number(
        ids.join(linked, "doc_id", "left_anti"), "doc_id", "turn"
    )
    full_assignment = truncate_lineage(
        assignment.union(
            unlinked.select("doc_id", _shard_for_row_number(spare_capacity))
        )
    )
    return with_random_row_number(
        full_assignment, "doc_id", "slot", by=["shard"]
    ).select("doc_id", "shard", "slot")


def find_cross_shard_links(assignment: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct links whose endpoints are in different shards."""
    edges = canonicalize_edges(links)
    for endpoint in ("src", "dst"):
        edges = edges.join(
            assignment.select("doc_id", "shard").toDF(endpoint, f"{endpoint}_shard"),
            endpoint,
        )
    return edges.filter("src_shard != dst_shard").select("src", "dst")


def _balanced_shard_sizes(total: int, shards: int) -> list[int]:
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def _collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or dict of any size as a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def _shard_for_row_number(sizes: list[int]) -> Column:
    """Map the row number in ``turn`` to a ``shard``, filling shards of the given ``sizes`` in order."""
    full_shards = F.filter(
        _collection_literal(list(accumulate(sizes)), "array<long>"),
        lambda end: end <= col("turn"),
    )
    return size(full_shards).alias("shard")


def _propagate_labels(
    assignment: DataFrame,
    edges: DataFrame,
    spare_capacity: list[int],
    max_sweeps: int | None,
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the assignment with the smallest edge cut found, plus its spare capacity."""
    best, best_cut_size, best_sweep = None, None, 0
    for sweep in count():
        proposals = truncate_lineage(_propose_moves(assignment, edges, sweep))
        # Collects at most one row per pair of shards.
        routes = (
            proposals.groupBy("shard", "target")
            .agg(F.count("*"), F.sum("cut"))
            .collect()
        )
        cut_size = sum(route[-1] for route in routes)
        if best is None or cut_size < best_cut_size:
            best = (proposals.select("doc_id", "shard"), spare_capacity)
            best_cut_size = cut_size
            best_sweep = sweep
        if not cut_size or sweep in (best_sweep + 2, max_sweeps):
            return best
        demand = {
            (shard, target): n_moves
            for shard, target, n_moves, _ in routes
            if shard != target
        }
        quotas, spare_capacity = _compute_move_quotas(demand, spare_capacity)
        limits = {
            route: quota for route, quota in quotas.items() if quota < demand[route]
        }
        assignment = (
            _apply_moves(proposals, limits)
            if any(quotas.values())
            else proposals.select("doc_id", "shard")
        )


def _propose_moves(assignment: DataFrame, edges: DataFrame, sweep: int) -> DataFrame:
    """Return each linked document's ``shard``, ``cut`` link count, ``target`` with most neighbours and move ``gain``.

    To keep two neighbours from just swapping shards, a document may only move to a shard that has a higher-priority
    neighbour. Lower ids have priority in even sweeps, and higher ids in odd sweeps.
    """
    has_priority = (col("neighbour") < col("doc_id")) == (sweep % 2 == 0)
    neighbours = edges.join(assignment.toDF("neighbour", "shard"), "neighbour")
    candidates = neighbours.select(
        "doc_id", "shard", lit(False).alias("own"), has_priority.alias("eligible")
    )
    candidates = candidates.union(
        assignment.select("doc_id", "shard", lit(True), lit(True))
    )
    is_current = col("own")
    vote_counts = candidates.groupBy("doc_id", "shard").agg(
        count_if(~is_current).alias("votes"),
        F.max(is_current).alias("own"),
        F.max("eligible").alias("eligible"),
    )
    eligible_votes = when(col("eligible"), col("votes"))
    current_votes = F.max(when(is_current, col("votes")))
    return vote_counts.groupBy("doc_id").agg(
        F.max(when(is_current, col("shard"))).alias("shard"),
        (F.sum("votes") - current_votes).alias("cut"),
        max_by(
            "shard",
            struct(eligible_votes, is_current, xxhash64("doc_id", "shard", lit(sweep))),
        ).alias("target"),
        (F.max(eligible_votes) - current_votes).alias("gain"),
    )


def _compute_move_quotas(
    demand: Mapping[Route, int], spare_capacity: list[int]
) -> tuple[dict[Route, int], list[int]]:
    """Return the number of moves allowed per route without overfilling a shard, and the resulting spare capacity."""
    pending, spare_capacity = [{} for _ in spare_capacity], list(spare_capacity)
    for (shard, target), n_moves in sorted(demand.items()):
        pending[shard][target] = n_moves
    for shard, target in sorted(demand):
        while pending[shard][target] and (
            path := _find_augmenting_path(pending, spare_capacity, shard, target)
        ):
            path_edges, end = list(pairwise([shard, *path])), path[-1]
            flow = min(pending[src][dst] for src, dst in path_edges)
            flow = flow if end == shard else min(flow, spare_capacity[end])
            for src, dst in path_edges:
                pending[src][dst] -= flow
            spare_capacity[shard] += flow
            spare_capacity[end] -= flow
    return {
        (shard, target): n_moves - pending[shard][target]
        for (shard, target), n_moves in demand.items()
    }, spare_capacity


def _find_augmenting_path(
    pending: list[dict[int, int]], spare_capacity: list[int], origin: int, start: int
) -> list[int]:
    """Return the shortest path of pending moves from ``start`` to ``origin`` or a shard with spare capacity, or []."""
    paths, visited = [[start]], {start}
    for path in paths:
        if path[-1] == origin or spare_capacity[path[-1]]:
            return path
        next_shards = [
            shard
            for shard, n_moves in pending[path[-1]].items()
            if n_moves and shard not in visited
        ]
        paths += [[*path, shard] for shard in next_shards]
        visited.update(next_shards)
    return []


def _apply_moves(proposals: DataFrame, limits: Mapping[Route, int]) -> DataFrame:
    """Apply the proposed moves. On routes with a limit, accept only that many, in descending order of gain."""
    if not limits:
        return proposals.select("doc_id", col("target").alias("shard"))
    limits_by_route = _collection_literal(
        {f"{shard}>{target}": limit for (shard, target), limit in limits.items()},
        "map<string,long>",
    )
    limit = try_element_at(limits_by_route, concat_ws(">", "shard", "target"))
    limited = proposals.filter(limit.isNotNull()).withColumn("loss", -col("gain"))
    ranked = with_random_row_number(
        limited, "doc_id", "turn", by=["shard", "target"], first=["loss"]
    )
    new_shard = when(col("turn") < limit, col("target")).otherwise(col("shard"))
    unlimited = proposals.filter(limit.isNull()).select("doc_id", "target")
    return truncate_lineage(
        ranked.select("doc_id", new_shard.alias("shard")).union(unlimited)
    )
