"""Near-duplicate detection using LSH banding of DartMinHash signatures, with verification on the full texts.

Clusters are the connected components of all pairs that share a band and meet the similarity threshold. They are
computed without materializing the pairs in any bucket:

1. Deduplicate identical texts.
2. Compare every member of a bucket with the bucket's pivot, its lowest id. This resolves a near-duplicate cluster of
   any size with one comparison per member.
3. Split buckets that still span several clusters into tiles of bounded size. Each task compares one tile exactly and
   returns only the edges needed to merge its clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from barloom.llm.arrays import bounded_batches, to_list_array
from barloom.llm.dart_minhash import (
    band_keys,
    multiset_shingle_hashes,
    shingle_hashes,
    compute_minhash_signatures,
    to_weighted_sets,
)
from barloom.llm.graphs import connected_components
from barloom.llm.tables import digest, filter_by_ids, coalesce_text
from barloom.llm.tiles import (
    EDGE_SCHEMA,
    ROW_BYTES,
    compute_intersection_sizes,
    find_similar_pairs,
    build_spanning_edges,
)
from barloom.session import truncate_lineage

_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Similarity is the weighted Jaccard index of two texts' shingles, with counts as weights. A pair with similarity s
    shares no band with probability (1 - s^band_rows)^bands, by default 3e-6 at the threshold and 4e-13 at 0.9.
    ``block_bytes`` controls the task size for comparing large buckets and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    block_bytes: int = 2 << 20


def cluster_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings | None = None
) -> DataFrame:
    """Return each ``doc_id`` with the lowest id in its cluster as ``class_id``, and ``kept`` set when they are equal.

    Texts of any length are compared in full. A text with fewer words than a shingle matches only texts with the same
    words, and null, empty and blank texts form one cluster. The threshold is inclusive. Rows with a null ``doc_id`` are
    dropped, and the rest are deduplicated by ``doc_id``, keeping the text with the greatest SHA-256 digest. Other
    columns are ignored, and empty input produces an empty result.
    """
    settings = settings or SimilaritySettings()
    texts = docs.select(
        col("doc_id").cast("long"), coalesce_text().cast("binary").alias("text")
    ).dropna()
    sketches_by_id = (
        _compute_sketches(texts, settings)
        .groupBy("doc_id")
        .agg(F.max(struct("digest", "buckets")).alias("sketch"))
    )
    sketches = truncate_lineage(sketches_by_id.select("doc_id", "sketch.*"))
    dedup_aggs = F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
    distinct_docs = truncate_lineage(sketches.groupBy("digest").agg(*dedup_aggs))

    members = truncate_lineage(_get_bucket_members(distinct_docs))
    candidate_texts = filter_by_ids(texts, members, keep=True)
    candidate_texts = truncate_lineage(
        candidate_texts.groupBy("doc_id").agg(
            max_by("text", digest("text")).alias("text")
        )
    )
    scored_pairs = truncate_lineage(
        _compare_with_pivots(members, candidate_texts, settings)
    )
    edges = scored_pairs.filter(col("similarity") >= settings.threshold).select(
        "doc_id", "pivot"
    )
    clusters = truncate_lineage(connected_components(edges.toDF("src", "dst")))
    cluster_merges = connected_components(
        _find_links_in_tiles(
            _with_cluster_ids(scored_pairs, clusters), candidate_texts, settings
        )
    )

    labelled = sketches.select("doc_id", "digest").join(
        distinct_docs.selectExpr("digest", "doc_id AS node"), "digest"
    )
    for components in (clusters, cluster_merges):
        labelled = labelled.join(components, "node", "left").selectExpr(
            "doc_id", "coalesce(component, node) AS node"
        )
    return labelled.selectExpr("doc_id", "node AS class_id", "node = doc_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings | None = None
) -> DataFrame:
    """Drop the rows whose ids ``cluster_near_duplicates`` marks as duplicates. All other rows are unchanged."""
    duplicate_ids = (
        cluster_near_duplicates(docs, settings).filter("NOT kept").select("doc_id")
    )
    return filter_by_ids(docs, truncate_lineage(duplicate_ids), keep=False)


def _compute_sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute each text's ``digest`` and its LSH ``buckets``, one per signature band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, _BATCH_BYTES, "text"):
            weighted_sets = to_weighted_sets(
                *shingle_hashes(batch["text"], settings.shingle_words)
            )
            keys = band_keys(
                compute_minhash_signatures(
                    *weighted_sets, settings.bands * settings.band_rows
                ),
                settings.bands,
            )
            buckets = to_list_array(
                keys.ravel(), np.arange(len(keys) + 1) * settings.bands
            )
            yield batch.drop_columns("text").append_column("buckets", buckets)

    with_digest = texts.withColumn("digest", digest("text"))
    return with_digest.mapInArrow(
        sketch_batches, "doc_id long, digest binary, buckets array<long>"
    )


def _get_bucket_members(distinct_docs: DataFrame) -> DataFrame:
    """Return the documents that share a band with another, listing each ``bucket`` and its ``pivot`` in ``shared``."""
    postings = distinct_docs.select(explode("buckets").alias("bucket"), "doc_id")
    buckets = postings.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    collisions = postings.join(
        truncate_lineage(buckets.filter("size > 1").drop("size")), "bucket"
    )
    return collisions.groupBy("doc_id").agg(
        collect_list(struct("bucket", "pivot")).alias("shared")
    )


def _compare_with_pivots(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Compare each ``doc_id`` with its other pivots, returning common ``buckets``, ``load`` and exact ``similarity``."""

    def to_shingle_sets(column: pa.Array) -> list[np.ndarray]:
        hashes, offsets = multiset_shingle_hashes(column, settings.shingle_words)
        return np.split(hashes, offsets[1:-1])

    def jaccard(left: np.ndarray, right: np.ndarray) -> float:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap / (len(left) + len(right) - overlap)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, _BATCH_BYTES, "text", "pivot_text"):
            scores = list(
                map(
                    jaccard,
                    to_shingle_sets(batch["text"]),
                    to_shingle_sets(batch["pivot_text"]),
                )
            )
            yield batch.drop_columns(["text", "pivot_text"]).append_column(
                "similarity", pa.array(scores)
            )

    pivots = array_remove(array_distinct("shared.pivot"), col("doc_id"))
    pairs = members.join(texts, "doc_id").withColumn("pivot", explode(pivots))
    pairs = pairs.withColumn(
        "buckets", expr("filter(shared, band -> band.pivot = pivot).bucket")
    )
    text_pairs = pairs.join(texts.toDF("pivot", "pivot_text"), "pivot").selectExpr(
        "doc_id",
        "pivot",
        "buckets",
        f"bigint(length(text)) + {ROW_BYTES} AS load",
        "text",
        "pivot_text",
    )
    return text_pairs.mapInArrow(
        score_batches,
        "doc_id long, pivot long, buckets array<long>, load long, similarity double",
    )


def _with_cluster_ids(scored_pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each non-pivot ``bucket`` member with its ``class_id``, flagged ``outsider`` if the pivot's differs."""
    for node_col, cluster_col in (("doc_id", "class_id"), ("pivot", "pivot_class")):
        scored_pairs = scored_pairs.join(
            clusters.toDF(node_col, cluster_col), node_col, "left"
        ).withColumn(cluster_col, coalesce(cluster_col, node_col))
    flagged = truncate_lineage(
        scored_pairs.withColumn("outsider", col("class_id") != col("pivot_class"))
    )
    return flagged.select(
        explode("buckets").alias("bucket"),
        "doc_id",
        "load",
        "similarity",
        "class_id",
        "outsider",
    )


def _find_links_in_tiles(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Find cross-cluster edges by comparing each block of external members with every block in the same bucket.

    External members are those outside the pivot's cluster. By the triangle inequality for Jaccard distance, a member
    that is much closer to the pivot than every external member cannot match any of them, so it is pruned.
    """

    def build_tile_edges(tile: pa.Table) -> pa.Table:
        overlap = compute_intersection_sizes(
            *multiset_shingle_hashes(
                tile["text"].combine_chunks(), settings.shingle_words
            )
        )
        return build_spanning_edges(
            find_similar_pairs(overlap, settings.threshold), tile["class_id"].to_numpy()
        )

    is_external = col("outsider")
    similarity = col("similarity")
    external_blocks, internal_blocks = (
        F.sum(condition.cast("int") * col("load")) / settings.block_bytes
        for condition in (is_external, ~is_external)
    )
    similarity_bound = F.max(when(is_external, similarity)) + (
        1 - settings.threshold + 1e-9
    )
    external_cluster = when(is_external, col("class_id"))
    bucket_stats = members.groupBy("bucket").agg(
        ceil(external_blocks).alias("outer_blocks"),
        ceil(internal_blocks).alias("inner_blocks"),
        similarity_bound.alias("reach"),
        (
            (F.min(external_cluster) < F.max(external_cluster))
            | (F.min(when(~is_external, similarity)) <= similarity_bound)
        ).alias("open"),
    )
    candidates = members.join(
        truncate_lineage(bucket_stats.filter("open")), "bucket"
    ).filter("similarity <= reach")
    # External blocks are numbered up from 0 and internal blocks down from -1. Two internal blocks are never paired.
    n_external = col("outer_blocks")
    n_internal = col("inner_blocks")
    id_hash = xxhash64("doc_id")
    paired = candidates.join(texts, "doc_id").select(
        "bucket",
        "class_id",
        "text",
        when(is_external, pmod(id_hash, n_external))
        .otherwise(-1 - pmod(id_hash, n_internal))
        .alias("block"),
        explode(
            sequence(when(is_external, -n_internal).otherwise(0), n_external - 1)
        ).alias("partner"),
    )
    tiles = paired.withColumns(
        {"block": least("block", "partner"), "partner": greatest("block", "partner")}
    )
    return tiles.groupBy("bucket", "block", "partner").applyInArrow(
        build_tile_edges, EDGE_SCHEMA
    )
