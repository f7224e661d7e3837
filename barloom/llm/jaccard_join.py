"""Exact self-join of documents on the Jaccard similarity of word shingles. Unlike MinHash, it has no false negatives.

1. Count the document frequency of every shingle across the corpus (``shingle_counts``).
2. Compute each document's prefix signatures: rare shingles individually, and frequent shingles in combinations
   (``prefix_signatures``). Most documents have so many unique shingles that they get no signatures.
3. Deduplicate identical sets. Assign the documents sharing a signature to the candidate group of its pivot, the one
   with the least unique text. Near-duplicates share hundreds of signatures, but nearly always with the same pivot, so
   a text is typically shuffled once. Every similar pair appears in at least one candidate group.
4. Verify the candidate groups on the full texts, in tiles of bounded size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from barloom.functions.windows import expanding_window
from barloom.llm.arrays import (
    to_binary_array,
    bounded_slices,
    flatten_lists,
    to_list_array,
    splitmix64,
)
from barloom.llm.graphs import connected_components
from barloom.llm.lots import partition_into_buckets
from barloom.llm.prefix_signatures import compute_prefix_signatures
from barloom.llm.scans import with_group_aggregates
from barloom.llm.shingle_counts import (
    quantize_frequency,
    lookup_frequency_levels,
    count_shared_shingles,
    shingle_sets,
)
from barloom.llm.tables import filter_by_ids, coalesce_text
from barloom.llm.tiles import (
    EDGE_SCHEMA,
    ROW_BYTES,
    compute_intersection_sizes,
    find_similar_pairs,
    build_spanning_edges,
)
from barloom.operators.grouped import spread
from barloom.session import new_work_folder
from barloom.sources.folders import write_table

_BATCH_SHINGLES = 1 << 16
_SKETCH_SCHEMA = "doc_id long, n_shingles long, load long, digest binary, signature array<long>, reach array<long>"
_TILE_KEYS = ("pivot", "block", "partner")


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents whose ``shingle_words``-word shingle sets are at least ``percent``% similar.

    The other fields only affect performance. Shingles whose document frequency reaches the first ``frequent`` cutoff
    are indexed in pairs, and from the second cutoff in triples. ``lot_bytes`` and ``block_bytes`` control task size.
    """

    percent: int = 85
    shingle_words: int = 4
    frequent: tuple[int, ...] = (32, 1024)
    lot_bytes: int = 4 << 20
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or min(self.frequent, default=2) < 2
        ):
            raise ValueError(
                f"The percentage must be 1 to 100, shingles need a word, and classes start at 2: {self}"
            )


def jaccard_components(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id``.

    ``component_id`` is the lowest id in the connected component, and ``set_id`` is the lowest id with an identical
    shingle set. Large candidate groups are first split into blocks that each include the pivot, which resolves a
    near-duplicate cluster of any size in linear time. Only members still outside the pivot's component are then
    compared with the rest of the group.

    Texts of any length are compared in full, after ASCII lowercasing. A text with fewer words than a shingle counts as
    a single shingle. Null, empty and blank texts have no shingles and no links. The threshold is inclusive. Rows with a
    null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping the greatest text. Other columns
    are ignored, and empty input produces an empty result.
    """
    return _compute_components(_JoinTables(docs, settings or JoinSettings()))


def jaccard_link_counts(
    docs: DataFrame, settings: JoinSettings | None = None
) -> DataFrame:
    """Return ``jaccard_components`` plus ``n_links``, each document's degree, including links to its exact duplicates.

    The degree distinguishes a component's hubs from its leaves. Counts are exact, and pairs are never materialized.
    Exact duplicates and close near-duplicates are counted in linear time, however many there are; the rest of each
    candidate group is compared in tiles. Input is handled as in ``jaccard_components``, and documents without shingles
    have no links.
    """
    tables = _JoinTables(docs, settings or JoinSettings())
    return (
        _compute_components(tables)
        .join(_count_links(tables), "doc_id", "left")
        .fillna({"n_links": 0})
    )


def jaccard_links(docs: DataFrame, settings: JoinSettings | None = None) -> DataFrame:
    """Return every similar pair of distinct sets, with their ``set_id``s as ``src`` and ``dst``, and ``similarity``.

    Input is handled as in ``jaccard_components``. Prefer that function when near-duplicate clusters can be large,
    because the number of links grows quadratically with cluster size.
    """
    tables = _JoinTables(docs, settings or JoinSettings())
    shingle_words = tables.settings.shingle_words
    threshold = tables.settings.percent / 100

    def score_pairs(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        overlap = compute_intersection_sizes(*shingle_sets(tile["text"], shingle_words))
        left, right = (
            find_similar_pairs(overlap, threshold) & (ids[:, None] < ids)
        ).nonzero()
        similarity = overlap[left, right] / (
            overlap[left, left] + overlap[right, right] - overlap[left, right]
        )
        return pa.table({"src": ids[left], "dst": ids[right], "similarity": similarity})

    tiles = tables.tiles(tables.members, lit(True)).groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(
        score_pairs, f"{EDGE_SCHEMA}, similarity double"
    ).distinct()


class _JoinTables:
    """Intermediate tables for the similarity join, each materialized once in the shared work folder.

    ``sketches`` has one row per document, and ``sets`` maps documents with signatures to their ``set_id``. ``members``
    has one row per ``pivot`` and candidate group member, with the member's ``text`` and the group's ``n_blocks``.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings):
        self.settings = settings
        self._folder = new_work_folder(docs.sparkSession, "jaccard")
        texts = docs.select(
            col("doc_id").cast("long"), coalesce_text().cast("binary").alias("text")
        )
        self.sketches = self.written(_compute_sketches(texts, settings), "sketches")
        # A duplicated set has no unique shingles, so it always has signatures.
        with_signatures = self.sketches.filter("digest IS NOT NULL")
        set_ids = with_group_aggregates(
            with_signatures.select("doc_id", "digest"),
            "digest",
            "doc_id",
            set_id=(F.min, col("doc_id")),
        )
        self.sets = self.written(set_ids.drop("digest"), "sets")
        distinct_sets = with_signatures.drop("digest").join(
            self.sets.filter("doc_id = set_id"), "doc_id", "semi"
        )
        candidate_groups = self.written(
            _build_candidate_groups(distinct_sets, settings.block_bytes), "crowds"
        )
        candidate_texts = (
            filter_by_ids(texts, candidate_groups, keep=True)
            .groupBy("doc_id")
            .agg(F.max("text").alias("text"))
        )
        self.members = self.written(
            candidate_groups.join(candidate_texts, "doc_id"), "members"
        )

    def written(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{self._folder}/{name}")

    def blocks(self, members: DataFrame) -> DataFrame:
        """Assign members to blocks within their candidate group, replicating the pivot to every block."""
        is_pivot = col("doc_id") == col("pivot")
        n_blocks = col("n_blocks")
        block_ids = when(is_pivot, sequence(lit(0), n_blocks - 1)).otherwise(
            array(_block_id(n_blocks))
        )
        return members.withColumn("partner", lit(0)).withColumn(
            "block", explode(block_ids)
        )

    def tiles(self, members: DataFrame, is_unresolved: Column) -> DataFrame:
        """Replicate members into tiles (block pairs) so each unresolved member is paired with the rest of its group.

        Unresolved blocks are numbered up from 0 and resolved blocks down from -1. Two resolved blocks are never paired.
        The ``home`` column holds the member's own block id.
        """
        conditions = {"n_open": is_unresolved, "n_settled": ~is_unresolved}
        size_aggs = {
            name: (F.sum, condition.cast("long") * col("load"))
            for name, condition in conditions.items()
        }
        with_sizes = with_group_aggregates(
            members, "pivot", "doc_id", **size_aggs
        ).filter("n_open > 0")
        n_unresolved, n_resolved = (
            ceil(col(name) / self.settings.block_bytes) for name in size_aggs
        )
        assigned = with_sizes.withColumn(
            "home",
            when(is_unresolved, _block_id(n_unresolved)).otherwise(
                -1 - _block_id(n_resolved)
            ),
        )
        paired = assigned.withColumn(
            "partner",
            explode(
                sequence(-n_resolved * is_unresolved.cast("long"), n_unresolved - 1)
            ),
        )
        return paired.withColumns(
            {"block": least("home", "partner"), "partner": greatest("home", "partner")}
        )

    def tiles_between_classes(self, members: DataFrame) -> DataFrame:
        """Build ``tiles``, treating members whose ``class_id`` differs from their pivot's as unresolved."""
        pivot_class_id = when(col("doc_id") == col("pivot"), col("class_id"))
        with_pivot_class = with_group_aggregates(
            members, "pivot", "doc_id", pivot_class=(F.max, pivot_class_id)
        )
        return self.tiles(
            with_pivot_class, ~col("class_id").eqNullSafe(col("pivot_class"))
        )

    def span(self, tiles: DataFrame) -> DataFrame:
        """Return, for each tile, a minimal set of edges connecting the ``class_id``s of all its similar pairs."""
        shingle_words = self.settings.shingle_words
        threshold = self.settings.percent / 100

        def build_tile_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("class_id")
            is_similar = find_similar_pairs(
                compute_intersection_sizes(*shingle_sets(tile["text"], shingle_words)),
                threshold,
            )
            return build_spanning_edges(is_similar, tile["class_id"].to_numpy())

        return (
            spread(tiles.select(*_TILE_KEYS, "class_id", "text"), _TILE_KEYS)
            .groupBy(*_TILE_KEYS)
            .applyInArrow(build_tile_edges, EDGE_SCHEMA)
        )


def _compute_components(tables: _JoinTables) -> DataFrame:
    blocks = tables.blocks(tables.members.withColumn("class_id", col("doc_id")))
    clusters = tables.written(connected_components(tables.span(blocks)), "classes")
    large_groups = tables.written(
        _with_class_id(tables.members.filter("n_blocks > 1"), clusters, "doc_id"),
        "large",
    )
    cluster_merges = connected_components(
        tables.span(tables.tiles_between_classes(large_groups))
    )

    labelled = tables.sketches.select("doc_id", "n_shingles").join(
        tables.sets.select("doc_id", "set_id"), "doc_id", "left"
    )
    labelled = _with_class_id(
        labelled.withColumn("set_id", coalesce("set_id", "doc_id")), clusters, "set_id"
    )
    merged = _with_class_id(labelled, cluster_merges, "class_id")
    return merged.selectExpr(
        "doc_id", "n_shingles", "class_id AS component_id", "set_id"
    )


def _count_links(tables: _JoinTables) -> DataFrame:
    """Compute ``n_links`` for documents with signatures, from clique sizes plus cross-clique links found in tiles."""
    shingle_words = tables.settings.shingle_words
    threshold = tables.settings.percent / 100

    def count_tile_links(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        block_ids, clique_ids, n_copies = (
            tile[name].to_numpy() for name in ("home", "class_id", "n_copies")
        )
        is_linked = find_similar_pairs(
            compute_intersection_sizes(*shingle_sets(tile["text"], shingle_words)),
            threshold,
        )
        is_linked &= clique_ids[:, None] != clique_ids
        # A pair can appear in many tiles. Count it only in its first shared group, in the tile of its two blocks.
        is_linked &= (
            compute_intersection_sizes(*flatten_lists(tile["crowds"].combine_chunks()))
            == 1
        )
        is_linked &= (block_ids[:, None] != block_ids) | (key[1] == key[2])
        counts = np.array(
            [n_copies[neighbour_mask].sum() for neighbour_mask in is_linked]
        )
        return pa.table({"doc_id": tile["doc_id"], "count": counts}).filter(counts > 0)

    copy_counts = tables.sets.groupBy(col("set_id").alias("doc_id")).agg(
        count("*").alias("n_copies")
    )
    distinct_sets = tables.written(
        _with_class_id(copy_counts, _find_cliques(tables), "doc_id"), "cliques"
    )
    cumulative_pivots = collect_list("pivot").over(
        expanding_window(["doc_id"], "pivot")
    )
    members = tables.written(
        tables.members.join(distinct_sets, "doc_id").withColumn(
            "crowds", cumulative_pivots
        ),
        "clique-members",
    )
    tiles = tables.tiles_between_classes(members).select(
        *_TILE_KEYS, "home", "crowds", "text", *distinct_sets.columns
    )
    cross_clique_counts = (
        spread(tiles, _TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(count_tile_links, "doc_id long, count long")
    )

    clique_sizes = with_group_aggregates(
        distinct_sets, "class_id", "doc_id", size=(F.sum, col("n_copies"))
    )
    grouped_counts = (
        clique_sizes.selectExpr("doc_id", "size - 1 AS count")
        .unionByName(cross_clique_counts)
        .groupBy("doc_id")
    )
    with_counts = tables.sets.join(
        tables.written(grouped_counts.agg(F.sum("count").alias("count")), "counts"),
        "doc_id",
        "left",
    )
    return with_group_aggregates(
        with_counts, "set_id", "doc_id", n_links=(F.max, col("count"))
    ).select("doc_id", "n_links")


def _find_cliques(tables: _JoinTables) -> DataFrame:
    """Map each ``doc_id`` to the pivot of its largest multi-block group within half the distance threshold, if any.

    Jaccard distance obeys the triangle inequality, so sets mapped to the same pivot are linked without a comparison.
    """
    shingle_words = tables.settings.shingle_words
    percent = tables.settings.percent

    def filter_near_pivot(block: pa.Table) -> pa.Table:
        hashes, offsets = shingle_sets(block["text"], shingle_words)
        sizes = np.diff(offsets)
        pivot_hashes = hashes[
            (block["doc_id"].to_numpy() == block["pivot"].to_numpy()).repeat(sizes)
        ]
        overlap = np.add.reduceat(
            np.isin(hashes, pivot_hashes), offsets[:-1], dtype=np.int64
        )
        is_near = 200 * overlap >= (100 + percent) * (
            sizes + len(pivot_hashes) - overlap
        )
        return block.select(["doc_id", "pivot", "n_blocks"]).filter(is_near)

    blocks = tables.blocks(tables.members.filter("n_blocks > 1")).select(
        *_TILE_KEYS, "doc_id", "n_blocks", "text"
    )
    near_members = (
        spread(blocks, _TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(filter_near_pivot, "doc_id long, pivot long, n_blocks long")
    )
    return near_members.groupBy("doc_id").agg(
        F.max(struct("n_blocks", "pivot"))["pivot"].alias("pivot")
    )


def _compute_sketches(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each document's size and signatures, plus a 128-bit ``digest`` of its set if it has any signatures."""
    buckets = partition_into_buckets(texts, settings.lot_bytes)
    n_buckets = buckets.count
    cutoff_levels = quantize_frequency(np.sort(settings.frequent))

    def sketch_bucket(bucket: pa.Table, frequencies: pa.Table) -> pa.Table:
        hashes, offsets = shingle_sets(bucket["text"], settings.shingle_words)
        levels = lookup_frequency_levels(hashes, frequencies, n_buckets)
        batches = []
        for row_slice in bounded_slices(np.diff(offsets), _BATCH_SHINGLES):
            batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
            hash_slice = slice(batch_offsets[0], batch_offsets[-1])
            batch_offsets = batch_offsets - batch_offsets[0]
            signatures = compute_prefix_signatures(
                hashes[hash_slice],
                levels[hash_slice],
                batch_offsets,
                cutoff_levels,
                settings.percent,
            )
            signature_offsets = np.searchsorted(
                signatures.owner, np.arange(len(batch_offsets))
            )
            columns = {
                "doc_id": bucket["doc_id"][row_slice],
                "n_shingles": np.diff(batch_offsets),
                "load": pc.add(
                    pc.binary_length(bucket["text"][row_slice]).cast(pa.int64()),
                    ROW_BYTES,
                ),
                "digest": pc.if_else(
                    np.diff(signature_offsets) > 0,
                    _compute_set_digests(hashes[hash_slice], batch_offsets),
                    None,
                ),
                "signature": to_list_array(signatures.value, signature_offsets),
                "reach": to_list_array(signatures.reach, signature_offsets),
            }
            batches.append(pa.table(columns))
        return pa.concat_tables(batches)

    frequencies = spread(
        count_shared_shingles(buckets, settings.shingle_words), ["lot"]
    )
    return (
        buckets.table.groupBy("lot")
        .cogroup(frequencies.groupBy("lot"))
        .applyInArrow(sketch_bucket, _SKETCH_SCHEMA)
    )


def _compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    prefix_sums = np.zeros((len(hashes) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = (
        hashes.cumsum(),
        splitmix64(hashes).cumsum(),
    )
    sums = np.diff(prefix_sums[offsets], axis=0)
    return to_binary_array(
        sums.ravel().view(np.uint8), 16 * np.arange(len(offsets))
    ).cast(pa.binary())


def _build_candidate_groups(distinct_sets: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per ``pivot`` and member ``doc_id``, with the member's ``load`` and the group's ``n_blocks``.

    A length filter on set size and ``reach`` drops a document's signature if it cannot be the first one a pair shares.
    """
    set_size = col("n_shingles")
    max_partner_size = col("reach")
    postings = distinct_sets.select(
        "doc_id", set_size, "load", inline(arrays_zip("signature", "reach"))
    )
    signature_aggs = {
        "holders": (F.sum, lit(1)),
        "smallest": (F.min, set_size),
        "furthest": (F.max, max_partner_size),
        "pivot": (F.min, struct(-max_partner_size / set_size, "doc_id")),
    }
    with_stats = with_group_aggregates(
        postings, "signature", "doc_id", **signature_aggs
    )
    candidates = with_stats.filter(
        "holders > 1 AND reach >= smallest AND n_shingles <= furthest"
    )
    members = candidates.selectExpr(
        "pivot.doc_id AS pivot", "doc_id", "load"
    ).distinct()
    with_sizes = with_group_aggregates(
        members,
        "pivot",
        "doc_id",
        n_members=(F.sum, lit(1)),
        total=(F.sum, col("load")),
    )
    return with_sizes.filter("n_members > 1").select(
        *members.columns, ceil(col("total") / block_bytes).alias("n_blocks")
    )


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "pivot"), n_blocks)


def _with_class_id(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add the component of ``node_col`` as ``class_id``, defaulting to the node's own id if it has no links."""
    joined = df.join(components.toDF(node_col, "component"), node_col, "left")
    return joined.withColumn("class_id", coalesce("component", node_col)).drop(
        "component"
    )
