"""Tests for product quantisation against a brute-force codebook search."""

import hashlib
from collections import Counter
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.equal_average import nearest_entries
from barloom.llm.tables import read_corpus_table
from barloom.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    train_codebooks,
)
from barloom.sources.folders import write_table
from tests.llm.support import (
    write_corpus_tables,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)


def _squared_distances(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - codebook) ** 2).sum(axis=2)


def _expected_report(rows: list[tuple]) -> list[tuple]:
    rows = sorted(
        row
        for row in rows
        if row[1] is not None and np.isfinite(np.array(row[1], float)).all()
    )
    scaled = np.floor(
        np.array([row[1] for row in rows], np.float32).astype(float) * 256
    ).astype(int)
    codes, errors, components = [], 0, []
    for subvectors in np.split(scaled, 16, axis=1):
        codebook = subvectors[:64].copy()
        for _ in range(2):
            assignments = _squared_distances(subvectors, codebook).argmin(axis=1)
            for entry in set(assignments):
                codebook[entry] = subvectors[assignments == entry].sum(axis=0) // sum(
                    assignments == entry
                )
        codes.append(_squared_distances(subvectors, codebook).argmin(axis=1).tolist())
        errors += _squared_distances(subvectors, codebook).min(axis=1)
        components += codebook.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    error_by_label = Counter()
    for (*_, label), error in zip(rows, errors):
        error_by_label[label] += error
    codes = [bytes(code).hex() for code in zip(*codes)]
    return [
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]


def _make_vectors_df(spark, rows: list[tuple]):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 5),
    st.integers(1, 40),
    st.sampled_from([1, 3, 100, 2**26]),
)
def test_search_finds_nearest_entry_with_lowest_index(seed, n_dims, n_entries, max_abs):
    rng = np.random.default_rng(seed)
    vectors, codebook = (
        rng.integers(-max_abs, max_abs + 1, (count, n_dims))
        for count in (60, n_entries)
    )
    result = nearest_entries(vectors, codebook)
    distances = _squared_distances(vectors, codebook)
    assert result.entry.tolist() == distances.argmin(axis=1).tolist()
    assert result.distance.tolist() == distances.min(axis=1).tolist()


def test_search_does_not_prune_entry_exactly_on_bound():
    assert nearest_entries(np.array([[0, 0]]), np.array([[1, 1], [1, -1], [2, 1]]))[
        ::2
    ] == ([0], 2)


def test_search_prunes_most_entries():
    vectors = np.random.default_rng(0).normal(0, 32, (2000, 4)).astype(int)
    assert nearest_entries(vectors, vectors[:64]).n_compared < 0.45 * 64 * 2000


def test_query_on_sample_matches_reference_lloyd_algorithm(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert collect_sorted_rows(
        queries.embedding_codes(spark, sample_dir)
    ) == _expected_report(list(map(tuple, rows)))


@pytest.mark.parametrize("count", [5, 1500])
def test_edge_case_rows_with_many_ties(spark, tmp_path, count):
    rng = np.random.default_rng(count)
    coarse_vectors = (rng.integers(-2, 3, (count, 32)) / 300).tolist()
    rows = [
        (2**40 - 7 * i, coarse_vectors[i * (i % 3 > 0)], [None, 0, -1, 0][i % 4])
        for i in range(count)
    ]
    rows += [
        (-i, [invalid_value] + [0.0] * 31, 0)
        for i, invalid_value in enumerate([None, nan, inf, -inf], 1)
    ]
    rows += [(0, None, None), (1, [0.0] * 32, 9), rows[1]]
    assert collect_sorted_rows(
        queries.embedding_codes(
            spark, write_corpus_tables(spark, tmp_path, embeddings=rows)
        )
    ) == _expected_report(rows)


def test_invalid_vectors_are_retained_with_null_code(spark):
    valid_rows = [(5, [0.5, 0.25]), (6, [-1.0, 2.0]), (None, [3.0, 3.0])]
    invalid_rows = [
        (1, []),
        (2, [1.0]),
        (3, [1e30, 0.0]),
        (4, None),
        (7, [1.0] * 4),
        (8, [None, 1.0]),
    ]
    vectors = add_conflicting_columns(
        _make_vectors_df(spark, valid_rows + invalid_rows), "code error cell count"
    )
    codebooks = train_codebooks(vectors, n_parts=2)
    assert codebooks.entries[..., 0].tolist() == [[128, -256, 768], [64, 512, 768]]
    encoded = {
        row.vec_id: (row.code, row.error, row.cell)
        for row in encode_vectors(vectors, codebooks).collect()
    }
    expected = {
        vec_id: (bytes([i, i]), 0, "extra") for i, (vec_id, _) in enumerate(valid_rows)
    }
    assert encoded == expected | {
        vec_id: (None, None, "extra") for vec_id, _ in invalid_rows
    }


def test_codebooks_round_trip_and_training_reduces_reconstruction_error(
    spark, tmp_path
):
    originals = np.random.default_rng(1).normal(0, 0.2, (900, 8))
    vectors = _make_vectors_df(
        spark, [*enumerate(originals.tolist()), (900, None)]
    ).repartition(3)
    errors = []
    for rounds in (0, 3):
        codebooks = train_codebooks(vectors, n_parts=4, n_entries=32, rounds=rounds)
        reloaded = Codebooks.from_table(
            write_table(codebooks.to_table(spark), str(tmp_path))
        )
        *rows, null_row = collect_sorted_rows(
            decode_vectors(encode_vectors(vectors, codebooks), reloaded).select(
                "vec_id", "decoded"
            )
        )
        assert null_row == (900, None) and reloaded.digest() == codebooks.digest()
        errors.append(
            np.mean((np.array([decoded for _, decoded in rows]) - originals) ** 2)
        )
    assert errors[1] < 0.8 * errors[0] < 0.2 * originals.var()


@pytest.mark.parametrize("n_entries", [3, 256])
def test_incompatible_codes_decode_to_null_without_misaligning_rows(spark, n_entries):
    codebooks = Codebooks(np.arange(2 * n_entries).reshape(2, n_entries, 1), scale=1)
    # Synthetic codes: one is too short and one too long, so their combined length equals that of two valid codes.
    codes = [b"\1", b"\0\2", b"\1\1\1", b"", None, b"\0\xff", b"\2\0", b"\2\0"]
    encoded = add_conflicting_columns(
        table(spark, enumerate(codes), vec_id=pa.int64(), code=pa.binary()), "decoded"
    ).coalesce(1)
    max_code_vector = [1, 512] if n_entries == 256 else None
    duplicate_vector = [3, n_entries + 1]
    expected = [
        None,
        [1, n_entries + 3],
        None,
        None,
        None,
        max_code_vector,
        duplicate_vector,
        duplicate_vector,
    ]
    assert collect_sorted_rows(decode_vectors(encoded, codebooks).drop("code")) == list(
        enumerate(expected)
    )


def test_empty_training_set(spark, tmp_path):
    assert (
        queries.embedding_codes(
            spark, write_corpus_tables(spark, tmp_path, embeddings=[])
        ).collect()
        == []
    )
    codebooks = train_codebooks(_make_vectors_df(spark, [(1, None)]), n_parts=2)
    encoded = encode_vectors(
        _make_vectors_df(spark, [(2, [1.0, 2.0])]),
        Codebooks.from_table(codebooks.to_table(spark)),
    )
    assert collect_sorted_rows(
        decode_vectors(encoded, codebooks).drop("embedding")
    ) == [(2, None, None, None)]
