"""Test the Jaccard similarity join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import definitions, queries
from barloom.llm.arrays import lengths_to_offsets, splitmix64
from barloom.llm.jaccard_join import (
    JoinSettings,
    jaccard_components,
    jaccard_link_counts,
    jaccard_links,
)
from barloom.llm.lots import partition_into_buckets
from barloom.llm.prefix_signatures import compute_prefix_signatures
from barloom.llm.shingle_counts import (
    quantize_frequency,
    lookup_frequency_levels,
    count_shared_shingles,
    shingle_sets,
)
from barloom.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    make_documents_df,
    replace_words,
    make_text,
    collect_sorted_rows,
    reference_connected_components,
    add_conflicting_columns,
)
from tests.support import assert_rows, assert_same_rows

# Limits low enough that a few dozen texts span several frequency classes, buckets and blocks.
LOW_MEMORY_SETTINGS = JoinSettings(frequent=(3, 8), lot_bytes=9000, block_bytes=12_000)


def _shingles(text: str | None) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    )


def _expected_edges(sets: dict, threshold_pct: int = 85) -> list[tuple]:
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    return [
        (a, b, overlap / union_size)
        for a, b, overlap, union_size in pairs
        if 100 * overlap >= threshold_pct * union_size > 0
    ]


def _expected_components(texts: dict) -> list[tuple]:
    sets = {doc_id: _shingles(text) for doc_id, text in sorted(texts.items())}
    component_ids = reference_connected_components(
        sets, [edge[:2] for edge in _expected_edges(sets)]
    )
    set_ids = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    return [
        (doc_id, len(shingles), component_ids[doc_id], set_ids.get(shingles, doc_id))
        for doc_id, shingles in sets.items()
    ]


def _expected_edge_counts(texts: dict) -> list[tuple]:
    edges = _expected_edges({doc_id: _shingles(text) for doc_id, text in texts.items()})
    degrees = Counter(node for edge in edges for node in edge[:2])
    return [(*row, degrees[row[0]]) for row in _expected_components(texts)]


def _signatures(
    sets: list[set[int]], frequency_cutoffs: list[int], threshold_pct: int
) -> list[dict[int, int]]:
    """For each set, map its signatures to their ``reach``, the maximum size of a set they can match."""
    counts = Counter(token for token_set in sets for token in token_set)
    hashes = dict(zip(counts, splitmix64(np.array(list(counts), np.uint64)).tolist()))
    tokens = [
        token for token_set in sets for token in sorted(token_set, key=hashes.get)
    ]
    values = np.array([*map(hashes.get, tokens)], np.uint64)
    levels = quantize_frequency(np.array([*map(counts.get, tokens)]))
    signatures = compute_prefix_signatures(
        values,
        levels,
        lengths_to_offsets(list(map(len, sets))),
        quantize_frequency(np.array(frequency_cutoffs)),
        threshold_pct,
    )
    return [
        dict(
            zip(
                signatures.value[signatures.owner == i],
                signatures.reach[signatures.owner == i],
            )
        )
        for i in range(len(sets))
    ]


@pytest.fixture(scope="module")
def corpus() -> dict[int, str]:
    """Build near-duplicates on both sides of the threshold, a chain of cumulative edits, and texts sharing passages."""
    rng = random.Random(0)
    passages = [make_text(100 + seed, 30) for seed in range(7)]
    texts = [
        replace_words(
            make_text(1, 200),
            *rng.sample(range(200), rng.randint(0, 6)),
            word=f"w{i % 9}",
        )
        for i in range(70)
    ]
    texts += [
        replace_words(make_text(2, 135), *range(0, 10 * step, 5)) for step in range(13)
    ]
    texts += [
        " ".join(sorted(rng.sample(passages, rng.randint(5, 7)))) for _ in range(25)
    ]
    texts += [make_text(3, n_words) for n_words in range(1, 76, 2)] + [
        make_text(seed) for seed in range(10, 20)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(),
    st.integers(1, 140),
    st.sampled_from([40, 70, 85, 100]),
    st.sets(st.integers(2, 12), max_size=3),
)
def test_similar_sets_share_a_signature_within_both_size_bounds(
    seed, size, threshold_pct, frequency_cutoffs
):
    rng = random.Random(seed)
    edit_rates = [rng.uniform(0, 1.05 - threshold_pct / 100) for _ in range(12)]
    sets = [
        {token for token in range(size) if rng.random() > edit_rate / 2}
        for edit_rate in edit_rates
    ]
    for token_set, edit_rate in zip(sets, edit_rates):
        token_set |= {
            rng.randrange(size, 4 * size) for _ in range(int(size * edit_rate / 2))
        }
    signatures = _signatures(sets, sorted(frequency_cutoffs), threshold_pct)
    for a, b, _ in _expected_edges(dict(enumerate(sets)), threshold_pct):
        assert any(
            max_size >= len(sets[b]) and signatures[b].get(key, 0) >= len(sets[a])
            for key, max_size in signatures[a].items()
        )


def test_combining_frequent_tokens_reduces_false_positive_candidates():
    rng = random.Random(1)
    sets = [set(rng.sample(range(400), 48)) for _ in range(150)]
    n_single_token_pairs, n_combined_token_pairs = (
        sum(
            not a.keys().isdisjoint(b)
            for a, b in combinations(_signatures(sets, frequency_cutoffs, 85), 2)
        )
        for frequency_cutoffs in ([], [2, 3])
    )
    assert n_combined_token_pairs < n_single_token_pairs / 4


def test_set_with_many_unshared_tokens_has_no_signatures():
    assert _signatures([set(range(100)), set(range(16, 116)), set()], [], 85) == [
        {},
        {},
        {},
    ]


def test_shingle_frequencies_are_counted_across_all_buckets(spark, corpus):
    buckets = partition_into_buckets(
        make_documents_df(spark, corpus.items()), LOW_MEMORY_SETTINGS.lot_bytes
    )
    texts = buckets.table.toArrow()
    shared_counts = count_shared_shingles(buckets, 4).toArrow()
    counts = Counter(shingle_sets(texts["text"], 4)[0].tolist())
    assert sorted(counts.values()) == sorted(
        Counter(s for text in corpus.values() for s in _shingles(text)).values()
    )
    assert buckets.count > 10
    for bucket_id in set(texts["lot"].to_pylist()):
        bucket_texts, bucket_shared_counts = (
            rows.filter(rows["lot"].to_numpy() == bucket_id)
            for rows in (texts, shared_counts)
        )
        hashes, _ = shingle_sets(bucket_texts["text"], 4)
        assert (
            lookup_frequency_levels(
                hashes, bucket_shared_counts, buckets.count
            ).tolist()
            == quantize_frequency([*map(counts.get, hashes.tolist())]).tolist()
        )


@pytest.mark.parametrize("layout", [JoinSettings(), LOW_MEMORY_SETTINGS])
def test_components_match_brute_force(spark, corpus, layout):
    assert collect_sorted_rows(
        jaccard_components(make_documents_df(spark, corpus.items()), layout)
    ) == _expected_components(corpus)


def test_finds_all_links_between_distinct_sets(spark, corpus):
    distinct_sets = {
        doc_id: _shingles(corpus[doc_id]) for *_, doc_id in _expected_components(corpus)
    }
    assert_rows(
        jaccard_links(make_documents_df(spark, corpus.items()), LOW_MEMORY_SETTINGS),
        _expected_edges(distinct_sets),
    )


def test_link_counts_match_brute_force_with_cliques_duplicates_and_edge_cases(
    spark, corpus
):
    near_duplicates = [
        replace_words(make_text(7, 400), position) for position in range(0, 400, 10)
    ]
    exact_duplicates = near_duplicates[:5] + list(corpus.values())[::9] * 2
    texts = corpus | dict(
        enumerate(
            [*near_duplicates, *exact_duplicates, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
            2**40,
        )
    )
    rows = [*texts.items(), *list(texts.items())[:4], (None, near_duplicates[0])]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows),
        "home crowds count size n_copies n_links class_id",
    )
    assert collect_sorted_rows(
        jaccard_link_counts(docs_df, LOW_MEMORY_SETTINGS)
    ) == _expected_edge_counts(texts)


def test_link_counts_on_empty_table(spark):
    assert jaccard_link_counts(make_documents_df(spark, [])).collect() == []


def test_edge_case_rows(spark):
    long_text = make_text(5, 40_000)
    words = make_text(6, 23).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "ONE\tTWO\n",
        "one two three",
        "É",
        "é",
        long_text,
        replace_words(long_text, 7, 30_000),
    ]
    texts += [
        "a b c d " * 9,
        "b c d a " * 2,
        *(" ".join(words[:n]) for n in (23, 20)),
        " ".join(words[4:]),
    ]
    texts = dict(enumerate(texts, 2**40))
    rows = [
        *texts.items(),
        *list(texts.items())[-4:],
        (None, long_text),
        (max(texts), "a lesser text"),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows),
        "lot pivot load digest n_shingles component_id set_id signature _salt",
    )
    actual = collect_sorted_rows(jaccard_components(docs_df))
    assert actual == _expected_components(texts)
    # Sharing 17 of 20 shingles exactly meets the threshold; sharing 16 does not.
    assert [row[1:3] for row in actual[-3:]] == [
        (20, actual[-3][0]),
        (17, actual[-3][0]),
        (16, actual[-1][0]),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_tables_without_shingles(spark, rows):
    assert collect_sorted_rows(jaccard_components(make_documents_df(spark, rows))) == [
        (doc_id, 0, doc_id, doc_id) for doc_id, _ in rows
    ]


def test_similarity_components_match_sql_definition(spark, sample_dir):
    expected = run_duckdb_query(
        definitions.SIMILARITY_COMPONENTS,
        documents=read_corpus_table(spark, sample_dir, "documents"),
    )
    assert (
        len(set(expected["component_id"].to_pylist()))
        < len(set(expected["set_id"].to_pylist()))
        < len(expected)
    )
    assert_same_rows(queries.similarity_components(spark, sample_dir), expected)


def test_similarity_link_counts_match_sql_definition(spark, sample_dir):
    expected = run_duckdb_query(
        definitions.SIMILARITY_LINK_COUNTS,
        documents=read_corpus_table(spark, sample_dir, "documents"),
    )
    assert_same_rows(queries.similarity_link_counts(spark, sample_dir), expected)
