"""Tests for range coder round trips, and for token files against the tokenizers library."""

import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from barloom.llm.arrays import to_list_array
from barloom.llm.byte_bpe import WordEncoder
from barloom.llm.queries import BYTE_TOKENIZER, token_file_index
from barloom.llm.range_coder import MAX_BLOCK_IDS, decode_block, encode_block
from barloom.llm.tables import read_corpus_table, tokenizer_file
from barloom.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    collect_sorted_rows,
    add_conflicting_columns,
)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request) -> tuple[WordEncoder, Tokenizer]:
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def _tokenize_with_reference(rows) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    start = 0
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, ids))
        start += len(ids)
    return expected


def _bits_per_id(ids: np.ndarray) -> float:
    block = encode_block(ids)
    np.testing.assert_array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 300_000), min_size=1, max_size=60),
    st.integers(1, 50),
)
def test_block_round_trip(ids, repeats):
    _bits_per_id(np.tile(ids, repeats))


def test_each_context_order_improves_compression():
    rng, size = np.random.default_rng(0), 200_000
    alphabet = rng.choice(50_000, 16, replace=False)
    # Each id is determined by the previous two together, but by neither alone.
    order2 = [0, 1]
    while len(order2) < size:
        order2.append((order2[-1] + 11 * order2[-2]) % 13)
    noise = rng.integers(0, 50_000, MAX_BLOCK_IDS)
    order0 = rng.geometric(0.15, size)
    # Each sample has 4.07 bits of entropy and determines the next id, so an order-0 model would need 5.07 bits per id.
    order1 = np.column_stack([order0, order0 + 1000]).ravel()
    bits = list(map(_bits_per_id, [noise, order0, order1, alphabet[order2]]))
    assert all(np.less(bits, [16.3, 4.4, 2.8, 0.5])), bits


@pytest.mark.parametrize("place", [0, 3, 5, 12, 400, -200])
def test_decode_rejects_truncated_or_corrupted_block(place):
    block = bytearray(encode_block(np.random.default_rng(0).geometric(0.01, 3000)))
    with pytest.raises(ValueError, match="block of ids"):
        decode_block(bytes(block[:place]))
    block[place] ^= 0x10
    with pytest.raises(ValueError, match="block of ids"):
        decode_block(bytes(block))


_FRAGMENTS = st.sampled_from(
    [*" \n\t  \u0085.,'aé1<", "'s", " the", "\n\n", "<|endoftext|>"]
)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text() | st.lists(_FRAGMENTS, max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_word_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert to_list_array(*encoder.encode(pa.array(texts))).to_pylist() == expected


def test_query_on_sample_matches_reference_tokenizer(spark, sample_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert collect_sorted_rows(token_file_index(spark, sample_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in _tokenize_with_reference(rows)
    ]


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path):
    rows = [
        ((i - 5) << 40, text)
        for i, text in enumerate(
            [make_text(2, 20_000), *EDGE_CASE_TEXTS, make_text(1, 60_000)]
        )
    ]
    rows += [(1 << 50, "again"), (1 << 50, "again"), (1 << 50, "other")]
    docs = add_conflicting_columns(
        make_documents_df(spark, [*rows[::-1], (None, "no id")]), "part ids start"
    )
    folder = f"{tmp_path}/ids"
    write_token_files(docs, folder, tokenizer_file(BYTE_TOKENIZER), block_ids=5000)
    assert len(list(Path(folder).glob("part-*"))) > 1
    assert collect_sorted_rows(
        read_token_files(spark, folder)
    ) == _tokenize_with_reference(rows)


def test_raises_on_corrupted_block_missing_input_or_existing_output(spark, tmp_path):
    docs = make_documents_df(spark, [(1, make_text(1))])
    folder = f"{tmp_path}/ids"
    write_token_files(docs, folder, tokenizer_file(BYTE_TOKENIZER), block_ids=100)
    # Simulate corruption by overwriting bytes in the second block.
    corrupted_blocks = expr(
        "transform(blocks, (code, at) -> if(at = 1, overlay(code, X'DEAD', length(code) - 20), code))"
    )
    spark.read.parquet(folder).withColumn("blocks", corrupted_blocks).write.parquet(
        f"{tmp_path}/damaged"
    )
    with pytest.raises(PythonException, match="fails its checksum"):
        read_token_files(spark, f"{tmp_path}/damaged").collect()
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, f"{tmp_path}/missing")
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, folder, tokenizer_file(BYTE_TOKENIZER))


def test_empty_table(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), f"{tmp_path}/ids", tokenizer_file(BYTE_TOKENIZER)
    )
    assert read_token_files(spark, f"{tmp_path}/ids").collect() == []
