"""Tests for variable-capacity best-fit packing against a reference implementation, and for the sequence layout."""

from itertools import accumulate

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    pack_texts,
    estimate_training_costs,
)
from barloom.llm.piece_model import PieceModel
from barloom.llm.queries import PIECE_MODEL, packed_documents
from barloom.llm.tables import read_corpus_table, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)

# A capacity of 16 has the lowest cost per token.
COSTS = {4: 6, 8: 10, 16: 17, 32: 40}


def _make_lengths_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), n_tokens=pa.int64())


def _assert_valid_packing(placements, lengths: dict, capacities) -> None:
    """Assert that each token is placed once, chunks do not overlap, and sequences use the smallest capacity that fits."""
    for key, offset_col, expected in (
        ("doc_id", "doc_offset", lengths),
        ("sequence_id", "position", None),
    ):
        chunks = placements.sort_values([key, offset_col])
        assert (
            chunks.groupby(key).n_tokens.cumsum() - chunks.n_tokens
            == chunks[offset_col]
        ).all()
        assert (
            expected is None or chunks.groupby(key).n_tokens.sum().to_dict() == expected
        )
    for (_, capacity), used_tokens in (
        placements.groupby(["sequence_id", "capacity"]).n_tokens.sum().items()
    ):
        assert capacity == min(length for length in capacities if length >= used_tokens)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32), min_size=1, max_size=60))
def test_best_fit_minimises_remaining_capacity(sizes):
    remaining_capacities = []
    for size, sequence_id in zip(sizes, pack_best_fit(sizes, COSTS)[0]):
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= size
        ]
        if not candidates:
            assert sequence_id == len(remaining_capacities)
            remaining_capacities.append(16 if size <= 16 else 32)
        assert not candidates or remaining_capacities[sequence_id] == min(candidates)
        remaining_capacities[sequence_id] -= size


def test_best_fit_mixes_capacities_and_shrinks_to_fit():
    sequence_ids, positions, capacities = pack_best_fit([20, 13, 11, 5, 3, 2], COSTS)
    assert sequence_ids.tolist() == [0, 1, 0, 2, 1, 2]
    assert positions.tolist() == [0, 0, 20, 0, 13, 5]
    assert capacities.tolist() == [32, 16, 32, 8, 16, 8]


def _reference_token_ids(rows) -> dict[int, list[int]]:
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(PIECE_MODEL)
    )
    return {doc_id: tokenizer.encode(text or "", add_eos=True) for doc_id, text in rows}


def _unpack_sequences(
    sequences: list[tuple], capacities, pad_id: int
) -> dict[int, list[int]]:
    """Reassemble each document's token ids, asserting that every sequence uses the smallest capacity that fits."""
    assert len({sequence[0] for sequence in sequences}) == len(sequences)
    chunks, ids_by_doc = [], {}
    for _, capacity, ids, doc_ids, doc_offsets, lengths in sequences:
        assert (
            len(ids)
            == capacity
            == min(length for length in capacities if length >= sum(lengths))
        )
        assert set(ids[sum(lengths) :]) <= {pad_id}
        chunks += zip(
            doc_ids,
            doc_offsets,
            (ids[end - size : end] for end, size in zip(accumulate(lengths), lengths)),
        )
    for doc_id, offset, ids in sorted(chunks):
        assert len(ids_by_doc.setdefault(doc_id, [])) == offset
        ids_by_doc[doc_id] += ids
    return ids_by_doc


def test_query_on_sample_matches_sentencepiece_and_reference_best_fit(
    spark, sample_dir
):
    expected_ids = _reference_token_ids(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sequences = collect_sorted_rows(packed_documents(spark, sample_dir))
    assert (
        _unpack_sequences(sequences, estimate_training_costs(), pad_id=0)
        == expected_ids
    )
    assert sum(map(len, expected_ids.values())) > 0.99 * sum(
        sequence[1] for sequence in sequences
    )

    bins = []
    for size in sorted(
        (
            len(ids[i : i + 8192])
            for ids in expected_ids.values()
            for i in range(0, len(ids), 8192)
        )
    )[::-1]:
        if not any(remaining >= size for remaining, _ in bins):
            bins.append(
                [next(length for length in (2048, 4096, 8192) if length >= size), []]
            )
        best_bin = min(
            (candidate for candidate in bins if candidate[0] >= size),
            key=lambda candidate: candidate[0],
        )
        best_bin[0] -= size
        best_bin[1].append(size)
    assert len(sequences) == len(bins)
    assert sorted(lengths[0] for *_, lengths in sequences) == sorted(
        lengths[0] for _, lengths in bins
    )


def test_pack_texts_handles_edge_cases_across_batches(spark):
    model = PieceModel.load(tokenizer_file(PIECE_MODEL))
    rows = [*enumerate(EDGE_CASE_TEXTS * 3), (-1, make_text(1, 30_000))]
    docs = make_documents_df(
        spark, [*rows, *rows[-5:], (-1, "a lesser text"), (None, "no id")]
    )
    docs = add_conflicting_columns(docs, "lot ids capacity lengths")
    sequences = collect_sorted_rows(
        pack_texts(docs, model, COSTS, pad_id=-1, lot_bytes=30_000)
    )
    assert _unpack_sequences(sequences, COSTS, pad_id=-1) == _reference_token_ids(rows)
    assert sequences == collect_sorted_rows(
        pack_texts(docs.repartition(3), model, COSTS, pad_id=-1, lot_bytes=30_000)
    )
    assert pack_texts(make_documents_df(spark, []), model).collect() == []


def test_pack_documents_handles_edge_cases_across_groups(spark):
    lengths = {doc_id: 7 for doc_id in range(-50, 50)} | {100: 32, 101: 33, 102: 5000}
    rows = [
        *lengths.items(),
        (3, 7),
        (4, 2),
        (None, 9),
        (200, None),
        (201, 0),
        (202, -1),
    ]
    docs = add_conflicting_columns(
        _make_lengths_df(spark, rows), "group capacity doc_offset"
    )
    placements = pack_documents(docs, COSTS, pieces_per_group=40)
    _assert_valid_packing(placements.toPandas(), lengths, COSTS)
    assert collect_sorted_rows(placements) == collect_sorted_rows(
        pack_documents(docs.repartition(3), COSTS, pieces_per_group=40)
    )


def test_assembled_sequences_contain_token_ids_and_padding(spark):
    rows = [
        (1, [1] * 10),
        (2, [2] * 3),
        (3, [3]),
        (1, [1] * 10),
        (2, [7]),
        (2, None),
        (4, None),
        (5, []),
        (None, [6]),
    ]
    encoded = add_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32())),
        "capacity position used",
    )
    placements = pack_documents(
        encoded.withColumn("n_tokens", F.size("ids")), {4: 5, 8: 8}
    )
    assert collect_sorted_rows(assemble_sequences(placements, encoded, pad_id=9)) == [
        (0, 8, [1] * 8, [1], [0], [8]),
        (1, 8, [2, 2, 2, 1, 1, 3, 9, 9], [2, 1, 3], [0, 8, 0], [3, 2, 1]),
    ]
    assert assemble_sequences(placements.limit(0), encoded.limit(0)).collect() == []


def test_empty_table_and_invalid_capacity(spark):
    assert pack_documents(_make_lengths_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        pack_documents(_make_lengths_df(spark, []), {0: 1})
