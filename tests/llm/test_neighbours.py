"""Test the vantage-point tree index against brute-force k-NN search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm.neighbours import build_index, recall, search_index
from barloom.llm.queries import nearest_embeddings
from barloom.llm.tables import read_corpus_table
from barloom.llm.vantage_tree import KnnSearch, Vectors, build_tree
from tests.llm.support import collect_sorted_rows, table, add_conflicting_columns
from tests.support import assert_rows


def _make_embeddings_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def _brute_force_knn(vectors: dict, query_ids, k: int = 5) -> list[tuple]:
    def cosine_similarity(left, right):
        return math.fsum(a * b for a, b in zip(left, right)) / (
            math.hypot(*left) * math.hypot(*right)
        )

    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-cosine_similarity(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def test_nearest_embeddings_has_high_recall_and_exact_scores_on_sample(
    spark, sample_dir
):
    vectors = dict(
        read_corpus_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = _brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]
    )
    actual = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in nearest_embeddings(
            spark, sample_dir
        ).collect()
    }
    hits = [
        (actual[query_id, vec_id], score)
        for query_id, _, vec_id, score in expected
        if (query_id, vec_id) in actual
    ]
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    np.testing.assert_allclose(*zip(*hits), rtol=1e-13)


def test_unrelaxed_search_is_exact_across_shards_and_blocks_with_duplicate_vectors(
    spark,
):
    values = np.random.default_rng(0).normal(size=(900, 4))
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist()))
    embeddings_df = _make_embeddings_df(spark, vectors.items())
    index = build_index(embeddings_df, shard_values=1000, leaf_size=4)
    queries_df = embeddings_df.filter("vec_id % 10 = 0")
    exact_df = search_index(index, queries_df, relaxation=1, block_values=130)
    assert_rows(exact_df, _brute_force_knn(vectors, range(0, 900, 10)))
    assert recall(search_index(index, queries_df), exact_df) >= 0.95
    assert 0.3 < recall(search_index(index, queries_df, relaxation=50), exact_df) < 1


def test_relaxation_reduces_comparisons_with_bounded_error():
    values = np.random.default_rng(1).normal(size=(5000, 5))
    order, radius = build_tree(Vectors(np.arange(5000), values), leaf_size=8)
    tree = Vectors(order, values[order])
    queries = Vectors(np.arange(200), values[:200])
    exact, relaxed = (
        KnnSearch(tree, radius, np.ones(5000, bool), queries, 5, relaxation)
        for relaxation in (1, 3)
    )
    assert relaxed.comparisons < exact.comparisons / 2 < 5000 * 200 / 10
    assert (np.sqrt(1 - relaxed.scores) <= 3 * np.sqrt(1 - exact.scores)).all()


def test_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (3, [0.0, 5.0]),
        (3, [0.0, 5.0]),
        (4, [1.0] * 3),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = add_conflicting_columns(
        _make_embeddings_df(spark, [*rows, *enumerate(invalid_embeddings, 10)]),
        "shard block radius rank score",
    )
    assert collect_sorted_rows(
        search_index(build_index(embeddings_df), embeddings_df)
    ) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (2, 1, 3, 1.0),
        (2, 2, 1, 0.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, 0.0),
    ]


def test_empty_tables_and_invalid_relaxation(spark):
    empty_df = _make_embeddings_df(spark, [])
    single_row_df = _make_embeddings_df(spark, [(0, [1.0])])
    assert search_index(build_index(empty_df), single_row_df).collect() == []
    assert search_index(build_index(single_row_df), empty_df).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        search_index(empty_df, single_row_df, relaxation=0.5)
