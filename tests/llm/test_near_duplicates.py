"""Test DartMinHash against its theoretical properties, and near-duplicate clusters against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import tables
from barloom.llm.arrays import lengths_to_offsets
from barloom.llm.dart_minhash import shingle_hashes, compute_minhash_signatures
from barloom.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from barloom.llm.queries import duplicate_clusters
from tests.llm.support import (
    make_documents_df,
    replace_words,
    make_text,
    collect_sorted_rows,
    reference_connected_components,
    add_conflicting_columns,
)


def _brute_force(rows) -> list[tuple]:
    def build_shingle_set(text):
        words = (text or "").encode().split()
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        return {
            hash((shingle, occurrence))
            for shingle, count in counts.items()
            for occurrence in range(count)
        }

    def is_similar(left, right):
        return 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)) and (
            9 * len(left & right) >= 4 * (len(left) + len(right))
        )

    sets = {doc_id: build_shingle_set(text) for doc_id, text in rows}
    cluster_ids = reference_connected_components(
        sets,
        (pair for pair in combinations(sets, 2) if is_similar(*map(sets.get, pair))),
    )
    return sorted(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in cluster_ids.items()
    )


@pytest.mark.parametrize("scale", [0.02, 1, 300])
def test_signature_collision_rate_matches_weighted_jaccard(scale):
    weights = np.random.default_rng(0).exponential(scale, (2, 40))
    elements = np.concatenate([np.arange(40), np.arange(10, 50)]).astype(np.uint64)
    signature_a, signature_b = compute_minhash_signatures(
        elements, weights.ravel(), lengths_to_offsets(np.array([40, 40])), 20_000
    )
    overlap = np.minimum(weights[0, 10:], weights[1, :30]).sum()
    assert np.mean(signature_a == signature_b) == pytest.approx(
        overlap / (weights.sum() - overlap), abs=0.012
    )


def test_signature_is_independent_of_other_rows_in_batch():
    elements = np.arange(300, dtype=np.uint64)
    weights = np.arange(1, 301)
    batch_signatures = compute_minhash_signatures(
        elements, weights, np.array([0, 1, 300]), 160
    )
    assert np.isfinite(batch_signatures).all()
    assert (
        batch_signatures[1]
        == compute_minhash_signatures(
            elements[1:], weights[1:], np.array([0, 299]), 160
        )[0]
    ).all()


def test_shingle_hashes_depend_on_words_and_order_but_not_whitespace():
    hashes, offsets = shingle_hashes(
        pa.array(["a b c", "\ta  b\nc ", "a c b", "ab c", "", " "]), 5
    )
    assert offsets.tolist() == list(range(7))
    assert hashes[0] == hashes[1] and hashes[4] == hashes[5] and len(set(hashes)) == 4


def test_duplicate_clusters_match_brute_force_on_sample(spark, sample_dir):
    expected = _brute_force(
        tables.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert collect_sorted_rows(duplicate_clusters(spark, sample_dir)) == expected


def test_finds_all_links_in_skewed_buckets(spark):
    # Nearly every LSH bucket a pair shares also holds the base passage, which is the pivot but matches neither text.
    passage, rng = make_text(0, 100), random.Random(0)
    texts = [passage] + [
        f"{passage} {make_text(1 + i // 2, 27)} end{i}" for i in range(40)
    ]
    texts += [
        replace_words(make_text(99, 150), *rng.sample(range(150), 2), word=f"v{i}")
        for i in range(60)
    ]
    rows = list(enumerate(texts))
    settings = SimilaritySettings(bands=8, band_rows=1, block_bytes=40_000)
    assert collect_sorted_rows(
        cluster_near_duplicates(make_documents_df(spark, rows), settings)
    ) == _brute_force(rows)


def test_edge_case_rows(spark):
    text = make_text(1, 49)
    long_text = make_text(2, 200_000)
    chain = [
        replace_words(make_text(3, 100), *range(10, 10 + 20 * step, 20))
        for step in range(5)
    ]
    # Changing one word in 49 leaves 40 of 50 shingles in common, exactly the threshold; one in 48 falls just below it.
    pairs = [
        text,
        replace_words(text, 20),
        make_text(4, 48),
        replace_words(make_text(4, 48), 20),
        long_text,
        replace_words(long_text, 7),
    ]
    shared_prefix_text = long_text[:400_000] + make_text(5, 100_000)
    short_texts = [
        None,
        "",
        " \n",
        "two words",
        "two  words",
        "other words",
        "ha " * 100,
        "ha " * 110,
        "ha " * 200,
    ]
    rows = [
        ((i - 3) << 40, text)
        for i, text in enumerate([*chain, *pairs, shared_prefix_text, *short_texts])
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*rows, *rows[:2], (None, text)]),
        "digest class_id kept bucket pivot",
    )
    assert collect_sorted_rows(cluster_near_duplicates(docs_df)) == _brute_force(rows)


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_drop_near_duplicates_keeps_first_per_cluster_and_all_columns(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", broadcast_limit)
    rows = [
        (None, make_text(1)),
        (1, make_text(1)),
        (2, make_text(2)),
        (3, replace_words(make_text(1), 5)),
        (4, make_text(1)),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows), "kept").select(
        "kept", "doc_id", "text"
    )
    assert (
        collect_sorted_rows(drop_near_duplicates(docs_df))
        == collect_sorted_rows(docs_df)[:3]
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
