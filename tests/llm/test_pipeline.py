"""Tests for the corpus pipeline on synthetic documents with low-quality text, duplicates and shared passages."""

import pytest
import sentencepiece

import corpus_pipeline
from barloom.llm.queries import PIECE_MODEL
from barloom.llm.tables import read_corpus_table, tokenizer_file
from barloom.sources.folders import write_table
from tests.llm.support import (
    write_corpus_tables,
    replace_words,
    make_text,
    collect_sorted_rows,
    add_conflicting_columns,
)

SHARED_PASSAGE = make_text(100, 60)
CLEAN_DOCS = {
    1: make_text(1),
    2: f"{make_text(2)} {SHARED_PASSAGE}",
    3: make_text(3, 30_000),
}
LOW_QUALITY_DOCS = {
    10: None,
    11: "",
    12: "too short",
    13: make_text(4).replace(" ", "$$$ "),
}
DUPLICATE_DOCS = {20: make_text(1), 21: replace_words(make_text(1), 50)}
SHARED_PASSAGE_DOCS = {30: f"{make_text(5)}\n{SHARED_PASSAGE}", 31: SHARED_PASSAGE}
ROWS = [
    (doc_id, text, None, "web", None)
    for doc_id, text in (
        CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS
    ).items()
]


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    folder = write_corpus_tables(
        spark,
        tmp_path,
        documents=[*ROWS, ROWS[0], (None, make_text(6), None, None, None)],
    )
    docs = add_conflicting_columns(
        read_corpus_table(spark, folder, "documents"), "kept class_id spans n_tokens"
    )
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, folder), f"{tmp_path}/{name}")
        results.append(docs)

    filtered, near_deduped, span_deduped, packed = results
    assert filtered.columns == near_deduped.columns == span_deduped.columns == columns
    assert [row[0] for row in collect_sorted_rows(filtered)] == [
        None,
        1,
        1,
        2,
        3,
        20,
        21,
        30,
        31,
    ]
    assert [row[0] for row in collect_sorted_rows(near_deduped)] == [
        None,
        1,
        1,
        2,
        3,
        30,
        31,
    ]
    expected_texts = CLEAN_DOCS | {30: f"{make_text(5)}\n"}
    assert [row[:5] for row in collect_sorted_rows(span_deduped)] == [
        (*row, None, "web", len(row[1])) for row in expected_texts.items()
    ]
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(PIECE_MODEL)
    )
    assert {doc_id for row in packed.collect() for doc_id in row.doc_ids} == set(
        expected_texts
    )
    tokens = [
        token for row in packed.collect() for token in row.ids[: sum(row.lengths)]
    ]
    assert sorted(tokens) == sorted(
        token
        for text in expected_texts.values()
        for token in tokenizer.encode(text, add_eos=True)
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(packed)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("near_dedup", [None, 1, 3, 3]),
        ("suffix_array_dedup", [1, 2, 3]),
        ("best_fit_packing", [1, 2, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, kept):
    rows = [
        (1, None),
        (2, ""),
        (3, CLEAN_DOCS[3]),
        (3, CLEAN_DOCS[3]),
        (4, CLEAN_DOCS[3]),
        (None, make_text(7)),
    ]
    folder = write_corpus_tables(
        spark, tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    docs = add_conflicting_columns(
        read_corpus_table(spark, folder, "documents"),
        "kept rejected_by digest data spans lot ids",
    )
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    if stage == "best_fit_packing":
        assert (
            sorted({doc_id for row in result.collect() for doc_id in row.doc_ids})
            == kept
        )
    else:
        assert result.columns == docs.columns
        assert [(row[0], *row[5:]) for row in collect_sorted_rows(result)] == [
            (doc_id, *["extra"] * 7) for doc_id in kept
        ]


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_tables(spark, tmp_path, documents=[])
        ).collect()
        == []
    )
