"""Tests for suffix arrays against sorted suffixes, and for span removal against a brute-force sliding window."""

import hashlib
import random
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import repeated_spans
from barloom.llm.arrays import flatten_bytes
from barloom.llm.queries import repeated_span_report
from barloom.llm.repeated_spans import drop_repeated_spans, remove_repeated_spans
from barloom.llm.suffix_array import build_suffix_arrays
from barloom.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    make_text,
    collect_sorted_rows,
    add_conflicting_columns,
)


def _brute_force(rows, width: int = 100) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans, chunks, start = [], [], 0
        for is_removed, run in groupby(removed_mask):
            end = start + len(list(run))
            spans, chunks = (
                (spans + [(start, end)], chunks)
                if is_removed
                else (spans, chunks + [data[start:end]])
            )
            start = end
        text = "".join(chunk.decode(errors="ignore") for chunk in chunks)
        results.append((doc_id, len(data), spans, b"".join(chunks), text))
    return results


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.binary() | st.text("ab", max_size=80).map(str.encode),
        min_size=1,
        max_size=10,
    )
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    suffix_arrays = [sorted(range(len(text)), key=lambda i: text[i:]) for text in texts]
    assert build_suffix_arrays(data, offsets).tolist() == [
        offset + i
        for offset, suffix_array in zip(offsets, suffix_arrays)
        for i in suffix_array
    ]


def test_report_on_sample_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert collect_sorted_rows(repeated_span_report(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes, _ in _brute_force(rows)
    ]


def test_edge_case_rows_match_brute_force(spark):
    ascii_text = make_text(1, 60).encode("ascii", "ignore").decode()
    long_text = make_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            ascii_text,
            f"<{ascii_text[:99]}>",
            f"[{ascii_text[120:220]}]",
            ascii_text[:60],
            ascii_text[60:120],
        ),
        *(
            long_text,
            replace_words(long_text, 100, 20_000),
            f"{make_text(3)} {make_text(4)} {make_text(3)}",
            "a" * 5000,
            "xyz" * 40,
            "b" * 100,
        ),
        *(
            f"é{make_text(5, 40)}è!",
            f"©{make_text(5, 40)}é!",
            f"漢{make_text(6, 40)}🙂",
            f"笢{make_text(6, 40)}🙃",
        ),
    ]
    rows = [((i - 5) << 40, text) for i, text in enumerate(texts)]
    docs = make_documents_df(spark, [*rows[::-1], *rows[-4:], (None, ascii_text)])
    assert collect_sorted_rows(
        remove_repeated_spans(
            add_conflicting_columns(docs, "data spans start anchor kept")
        )
    ) == _brute_force(rows)


@pytest.mark.parametrize("width", [8, 25, 100])
def test_skewed_passages_match_brute_force_with_salting_and_small_batches(
    spark, monkeypatch, width
):
    overrides = {
        "_SEGMENTS_PER_SALT": 40,
        "_SAMPLED_SHARE": 0.2,
        "_SCAN_BYTES": 999,
        "_SORT_BYTES": 20_000,
    }
    for name, value in (
        overrides | {"_GATHER_BYTES": 1, "_SEGMENTS_PER_TEXT": 4}
    ).items():
        monkeypatch.setattr(repeated_spans, name, value)
    rng = random.Random(width)
    passages = [make_text(seed, 40) for seed in range(30)]

    def make_random_text():
        passage = rng.choices(passages, [0.7**rank for rank in range(30)])[0][
            rng.randrange(40) :
        ]
        return passage.join(
            "".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(2)
        )

    rows = [(doc_id, make_random_text()) for doc_id in range(500)]
    assert collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, rows), width)
    ) == _brute_force(rows, width)


def test_drop_repeated_spans_preserves_other_columns_and_drops_emptied_documents(spark):
    rows = [
        (1, make_text(1)),
        (2, make_text(1)),
        (3, f"{make_text(1)}!"),
        (3, f"{make_text(1)}!"),
        (4, None),
        (None, "no id"),
    ]
    cleaned = drop_repeated_spans(
        add_conflicting_columns(make_documents_df(spark, rows), "spans a.b")
    )
    assert collect_sorted_rows(cleaned) == [
        (*row, "extra", "extra") for row in [(1, make_text(1)), (3, "!"), (4, "")]
    ]


def test_empty_table(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).collect() == []
