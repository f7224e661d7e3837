"""Tests for converting saved models from Arrow to Python rows for per-series tasks."""

import timeit

import pyarrow as pa

from barloom.operators import grouped


def test_to_rows_matches_arrow_to_pylist():
    columns = {
        "target": ["close", None, "volume"],
        "split_on": [[2**60 + 1, 2], None, []],
        "leaves": [[0.1, None], [float("inf")], [-0.0, 3.0]],
        "names": [["a"], [], None],
    }
    table = pa.concat_tables([pa.table(columns).slice(1), pa.table(columns)])
    assert repr(grouped._to_rows(table)) == repr(table.to_pylist())


def test_long_numeric_lists_are_converted_in_bulk():
    table = pa.table({"leaves": [[0.5] * 50_000]})
    converters = lambda: grouped._to_rows(table), table.to_pylist
    bulk_seconds, elementwise_seconds = (
        min(timeit.repeat(converter, number=1)) for converter in converters
    )
    assert bulk_seconds < elementwise_seconds / 2
