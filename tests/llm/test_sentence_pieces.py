"""Tests for BPE encoding and decoding against the sentencepiece library."""

import hashlib
import re
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.arrays import to_list_array, lengths_to_offsets
from barloom.llm.piece_model import PieceModel
from barloom.llm.queries import PIECE_MODEL, sentencepiece_round_trip
from barloom.llm.sentence_pieces import decode_pieces, encode_pieces, piece_count
from barloom.llm.tables import read_corpus_table, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text() | st.text(" ▁\n\r.=-aeinst", max_size=60), min_size=1, max_size=8
    )
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert to_list_array(*model.encode(pa.array(texts))).to_pylist() == library.encode(
        texts
    )


@pytest.mark.parametrize("length", [510, 511, 512, 30_000])
def test_encode_matches_sentencepiece_for_long_words(model, library, length):
    texts = [
        "a" * length,
        " " * length,
        "=-" * length,
        "".join(random.Random(0).choices("aeinrst", k=length)),
    ]
    assert to_list_array(*model.encode(pa.array(texts))).to_pylist() == library.encode(
        texts
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.integers(3, 300) | st.integers(3, 31_999), max_size=6),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece(model, library, sequences):
    sequences = [
        *sequences,
        *([model.bos_id, *ids, 0, model.eos_id] for ids in sequences),
    ]
    ids = np.array([token_id for sequence in sequences for token_id in sequence])
    decoded = model.decode(ids, lengths_to_offsets(np.array(list(map(len, sequences)))))
    assert decoded.to_pylist() == [library.decode(sequence) for sequence in sequences]


def test_decode_rejects_out_of_range_ids(model):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        model.decode(np.array([32_000]), np.array([0, 1]))


def test_query_on_sample_matches_sentencepiece(spark, sample_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "", add_eos=True)
        hash_inputs = " ".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    docs = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    result = sentencepiece_round_trip(spark, sample_dir)
    assert (
        len(re.findall(r"(?:round_trip|encode|decode)\(", get_physical_plan(result)))
        == 1
    )
    assert collect_sorted_rows(result) == [
        build_expected_row(*row) for row in collect_sorted_rows(docs)
    ]


def test_edge_case_rows_match_sentencepiece(spark, model, library):
    rows = [
        (None, "no id"),
        (0, "twice"),
        (0, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, make_text(1, 400_000)], 1),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "ids decoded")
    result = decode_pieces(encode_pieces(docs, model, add_bos=True), model).withColumn(
        "count", piece_count(model)
    )
    encoded = [
        (doc_id, text, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(result) == [
        (*row, library.decode(row[2]), len(row[2]) - 1) for row in encoded
    ]


def test_handles_invalid_utf8_and_null_ids(spark, model, library):
    # This synthetic input is deliberately invalid UTF-8.
    encoded = encode_pieces(
        spark.sql("SELECT cast(X'61FF62' AS string) AS text"), model, add_eos=False
    )
    assert encoded.first()["ids"] == library.encode("a�b")
    ids_df = table(
        spark,
        [(None,), ([],), ([None],), ([None, *library.encode("kept")],)],
        ids=pa.list_(pa.int32()),
    )
    assert collect_sorted_rows(decode_pieces(ids_df, model).select("decoded")) == [
        ("",),
        ("",),
        ("",),
        ("kept",),
    ]


def test_empty_table(spark, model):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )
