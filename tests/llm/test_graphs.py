"""Test connected components, slot numbering and balanced label propagation."""

import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from barloom.llm.graphs import symmetrize_edges, connected_components
from barloom.llm.queries import document_shards
from barloom.llm.sharding import (
    _propagate_labels,
    assign_shards,
    find_cross_shard_links,
    link_exact_duplicates,
)
from barloom.llm.tables import read_corpus_table
from tests.llm.support import (
    write_corpus_tables,
    make_documents_df,
    make_text,
    collect_sorted_rows,
    reference_connected_components,
    table,
    add_conflicting_columns,
)


def _make_edges_df(spark, pairs):
    return table(spark, pairs, src=pa.int64(), dst=pa.int64())


def _assert_balanced_contiguous_shards(
    rows: list[tuple], doc_ids, n_shards: int
) -> None:
    assert [doc_id for doc_id, *_ in rows] == sorted(doc_ids)
    sizes = Counter(shard for _, shard, _ in rows)
    assert set(sizes) <= set(range(n_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    assert sorted(row[1:] for row in rows) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(150)] + [
        (999, leaf) for leaf in range(800, 900)
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(110)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        _make_edges_df(spark, [*edges, *edges[:5], (5000, 5000), (5001, None)])
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())


@pytest.mark.usefixtures("without_python")
def test_document_shards_are_balanced_and_colocate_duplicates_on_sample(
    spark, sample_dir
):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = collect_sorted_rows(document_shards(spark, sample_dir))
    _assert_balanced_contiguous_shards([(row[0], *row[4:6]) for row in rows], texts, 8)
    for doc_id, size, checksum, strategy, _, _, grown_shard in rows:
        text = (texts[doc_id] or "").encode()
        assert (size, checksum, strategy, grown_shard) == (
            len(text) + 1,
            zlib.crc32(text),
            "rows",
            None,
        )
    assert (
        len({(texts[row[0]], row[4]) for row in rows})
        == len(set(texts.values()))
        < len(rows)
    )


def test_full_shards_swap_documents_to_reduce_edge_cut(spark):
    rng = random.Random(0)
    pairs = {
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(600)
        for _ in range(4)
    }
    edges_df = _make_edges_df(spark, pairs)
    assignments_df = assign_shards(
        spark.range(600).toDF("doc_id"), edges_df, shards=3, max_sweeps=4
    )
    _assert_balanced_contiguous_shards(
        collect_sorted_rows(assignments_df), range(600), 3
    )
    # Random shard assignment would cut two thirds of the edges.
    assert find_cross_shard_links(assignments_df, edges_df).count() < 0.2 * len(
        {frozenset(pair) for pair in pairs if len(set(pair)) == 2}
    )


def test_edge_cut_is_zero_when_groups_fit_shards_exactly(spark):
    docs_df = spark.range(8000).selectExpr("id AS doc_id", "string(id % 200) AS text")
    edges_df = link_exact_duplicates(docs_df)
    assignments_df = assign_shards(docs_df, edges_df)
    _assert_balanced_contiguous_shards(
        collect_sorted_rows(assignments_df), range(8000), 8
    )
    assert find_cross_shard_links(assignments_df, edges_df).count() == 0


def test_misplaced_documents_rotate_between_full_shards_when_no_pairwise_swap_exists(
    spark,
):
    star_edges_df = _make_edges_df(
        spark, [(doc_id // 10 * 10, doc_id) for doc_id in range(40) if doc_id % 10]
    )
    initial_assignments = [(doc_id, (doc_id + 3) // 10 % 4) for doc_id in range(40)]
    initial_assignments = table(
        spark, initial_assignments, doc_id=pa.int64(), shard=pa.int32()
    )
    assignments_df, free_capacity = _propagate_labels(
        initial_assignments,
        symmetrize_edges(star_edges_df).toDF("doc_id", "neighbour"),
        [0] * 4,
        None,
    )
    assert (
        collect_sorted_rows(assignments_df)
        == [(doc_id, doc_id // 10) for doc_id in range(40)]
        and free_capacity == [0] * 4
    )


def test_document_shards_deduplicates_by_doc_id(spark, tmp_path):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [(1, "a"), (1, "a"), (1, "abc"), (2, None)]
    ]
    assert [
        row[:2]
        for row in collect_sorted_rows(
            document_shards(spark, write_corpus_tables(spark, tmp_path, documents=rows))
        )
    ] == [
        (1, 4),
        (2, 1),
    ]


def test_edge_case_rows_and_group_larger_than_shard(spark):
    rows = [(i, "hot") for i in range(35)] + [(i, str(i)) for i in range(35, 98)]
    rows += [(98, None), (99, ""), (100, make_text(1, 100_000))]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, [*rows, *rows[:3], (None, "hot")]),
        "shard slot digest src turn _cell",
    )
    edges_df = link_exact_duplicates(docs_df).union(
        _make_edges_df(spark, [(1, 777), (None, 2), (3, 3)])
    )
    assignments = collect_sorted_rows(
        assign_shards(docs_df, edges_df, shards=4, max_sweeps=3)
    )
    _assert_balanced_contiguous_shards(assignments, range(101), 4)
    assert max(Counter(shard for _, shard, _ in assignments[:35]).values()) >= 23


def test_small_input_empty_input_and_zero_shards(spark):
    empty_edges_df = _make_edges_df(spark, [])
    _assert_balanced_contiguous_shards(
        collect_sorted_rows(
            assign_shards(spark.range(3).toDF("doc_id"), empty_edges_df)
        ),
        range(3),
        8,
    )
    assert assign_shards(make_documents_df(spark, []), empty_edges_df).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_documents_df(spark, []), empty_edges_df, shards=0)
