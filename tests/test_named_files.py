"""Tests for per-instrument files: overwrites, write failures and the refresh job. All data is synthetic."""

import tracemalloc
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from barloom.cli import main
from barloom.jobs.refresh import refresh_files
from barloom.operators.cleaning import dedupe_keep_first
from barloom.plans import inputs
from barloom.sources.named_file_sink import NamedFileSink
from barloom.sources.series_csv import read_instrument_csv, write_instrument_csv
from barloom.sources.tables import SCHEMAS, read_table, table_path
from tests.support import collect_column, hour, make_hourly_df


def _read_files(folder: Path) -> dict[str, str]:
    """Recursively read all files in the folder, including hidden ones, keyed by file name."""
    return {file.name: file.read_text() for file in folder.rglob("*") if file.is_file()}


def _read_values(spark, folder: Path) -> list[tuple]:
    return [
        (row.series_id, row.x)
        for row in sorted(read_instrument_csv(spark, str(folder), ["x"]).collect())
    ]


def _make_writer(folder: Path, **options: str):
    schema = StructType().add("name", "string").add("text", "string")
    return NamedFileSink({"uri": folder.as_uri(), **options}).writer(
        schema, overwrite=True
    )


def _make_batch(*rows: tuple) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([row[i] for row in rows], pa.string()) for i in (0, 1)],
        ["name", "text"],
    )


def test_second_write_overwrites_only_matching_files(spark, tmp_path):
    write_instrument_csv(
        make_hourly_df(spark, a=[100, 101, 102], b=[7]), str(tmp_path), ["x"]
    )
    write_instrument_csv(make_hourly_df(spark, a=[200], c=[None]), str(tmp_path), ["x"])
    assert _read_values(spark, tmp_path) == [("a", 200), ("b", 7), ("c", None)]
    assert (
        _read_files(tmp_path)["a.csv"]
        == "Datetime,x\n2024-01-01 00:00:00+00:00,200.0\n"
    )
    assert sorted(_read_files(tmp_path)) == ["a.csv", "b.csv", "c.csv"]


def test_multi_batch_file_is_sorted_by_time(spark, tmp_path):
    write_instrument_csv(
        make_hourly_df(spark, a=range(2500), b=range(900)), str(tmp_path), ["x"]
    )
    for name, length in {"a.csv": 2500, "b.csv": 900}.items():
        assert [
            float(line.split(",")[1])
            for line in _read_files(tmp_path)[name].splitlines()[1:]
        ] == list(range(length))


def test_failed_write_preserves_existing_files_even_if_other_tasks_succeed(
    spark, tmp_path
):
    write_instrument_csv(
        make_hourly_df(spark, s0=[1], s1=[2], s7=[3]), str(tmp_path), ["x"]
    )
    original_files = _read_files(tmp_path)
    failing_df = spark.range(0, 16_000, numPartitions=8).selectExpr(
        "concat('s', id DIV 2000) AS series_id",
        "TIMESTAMP_NTZ '2024-01-01' + id * INTERVAL 1 HOUR AS ts",
        "IF(id = 15999, raise_error('lost'), double(id)) AS x",
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        write_instrument_csv(failing_df, str(tmp_path), ["x"], clustered=True)
    assert _read_values(spark, tmp_path) == [("s0", 1), ("s1", 2), ("s7", 3)]
    assert {
        file.name: file.read_text() for file in tmp_path.glob("[0-9]*/*")
    } == original_files


def test_only_committed_task_attempt_is_published(tmp_path):
    writer = _make_writer(tmp_path, suffix=".txt", header="head\n")
    writer.write(iter([_make_batch(("a", "lost attempt"), ("b", "lost attempt"))]))
    commit_message = writer.write(
        iter(
            [
                _make_batch(("a", "1"), ("a", None)),
                _make_batch(),
                _make_batch(("a", "é"), ("", "")),
            ]
        )
    )
    assert not any(tmp_path.glob("[0-9]*/*"))
    writer.commit([commit_message, writer.write(iter([]))])
    assert _read_files(tmp_path) == {"a.txt": "head\n1é", "%.txt": "head\n"}


def test_abort_removes_only_its_own_staged_files(tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    writer = _make_writer(tmp_path)
    other_writer = _make_writer(tmp_path)
    other_writer.write(iter([_make_batch(("other", "another job's draft"))]))
    writer.abort([writer.write(iter([_make_batch(("a", "draft"))])), None])
    assert _read_files(tmp_path) == {
        "notes.txt": "keep me",
        "other": "another job's draft",
    }


@pytest.mark.parametrize(
    ("names", "refusal"),
    [("aba", "do not follow each other"), (["a", None], "cannot be null")],
)
def test_rejects_non_contiguous_rows_and_null_names(tmp_path, names, refusal):
    with pytest.raises(ValueError, match=refusal):
        _make_writer(tmp_path).write(
            iter([_make_batch(*((name, "text") for name in names))])
        )


def test_writer_streams_file_with_bounded_memory(tmp_path):
    writer = _make_writer(tmp_path)
    memory_samples = []
    baseline_bytes = pa.total_allocated_bytes()

    def generate_batches():
        for _ in range(200):
            yield _make_batch(*[("big", "x" * 100)] * 1000)
            memory_samples.append(
                pa.total_allocated_bytes()
                - baseline_bytes
                + tracemalloc.get_traced_memory()[0]
            )

    tracemalloc.start()
    try:
        writer.commit([writer.write(generate_batches())])
    finally:
        tracemalloc.stop()
    assert (
        next(tmp_path.rglob("big")).stat().st_size
        == 20_000_000
        > 20 * max(memory_samples)
    )


def test_timestamps_and_values_round_trip_across_sessions(spark, tmp_path):
    values = [0.1 + 0.2, None, 1e-300, -1.7976931348623157e308, 1 / 3, 5e-324]
    micros = [0, 1, 120, 500_000, 999_990, 999_999]
    rows = [
        ("a", datetime(2024, 3, 10, 2, 30, 0, micro), value)
        for micro, value in zip(micros, values)
    ]
    other_session = spark.newSession()
    df = other_session.createDataFrame(
        rows, "series_id string, ts timestamp_ntz, x double"
    )
    make_hourly_df(spark, a=[1])
    write_instrument_csv(df, str(tmp_path), ["x"])
    assert sorted(read_instrument_csv(spark, str(tmp_path), ["x"]).collect()) == rows


def test_dedupe_keeps_first_line_per_timestamp_across_file_splits(spark, tmp_path):
    lines = [f"2024-01-01 0{i % 2}:00:00.5+01:00,{i}" for i in range(3000)]
    (tmp_path / "AU.csv").write_text("\n".join(["Datetime,x", *lines]))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    records_df = read_instrument_csv(
        small_split_session, str(tmp_path), ["x"], numbered=True
    )
    deduped_df = dedupe_keep_first(records_df, "record")
    assert collect_column(deduped_df, "x") == [0, 1]
    assert collect_column(deduped_df, "ts") == [
        hour(offset) + timedelta(seconds=0.5) for offset in (-1, 0)
    ]


def test_refresh_advances_window_and_preserves_files_without_new_data(spark, tmp_path):
    closes = {
        "MOVES": {0: 1.0, 30: 2.0, 60: 3.0},
        "ENDS": {0: 4.0},
        "BREAKS": {0: 5.0, 60: None},
    }
    rows = [
        (offset, series_id, hour(offset), close, 9.0, 0.5, 1.0, None, 0, hour(offset))
        for series_id, closes_by_hour in closes.items()
        for offset, close in closes_by_hour.items()
    ]
    bars_df = spark.createDataFrame(rows, SCHEMAS["hourly_bars"])
    folders = (f"{tmp_path}/a", f"{tmp_path}/b")
    assert collect_column(
        refresh_files(bars_df, *folders, hour(48), lookback_days=2), "close_price"
    ) == [5, 4, 1, 2]
    assert collect_column(
        refresh_files(bars_df, *folders, hour(72), lookback_days=2), "close_price"
    ) == [5, 4, 2, 3]
    assert _read_files(tmp_path / "a")["BREAKS.csv"].splitlines() == [
        "Datetime,Close,High,Low,Open,Volume",
        "2024-01-03 12:00:00+00:00,,9.0,0.5,1.0,",
    ]
    with pytest.raises(ValueError, match="different folders"):
        refresh_files(bars_df, folders[0], f"{folders[0]}/", hour(72))


def test_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    folders = tmp_path / "bars", tmp_path / "enriched"
    refresh_files(
        read_table(spark, awkward_dir, "hourly_bars"), *map(str, folders), inputs.AS_OF
    )
    original_files = list(map(_read_files, folders))
    main(
        [
            "refresh",
            table_path(awkward_dir, "hourly_bars"),
            *map(str, folders),
            "--end",
            str(inputs.AS_OF),
        ]
    )
    assert list(map(_read_files, folders)) == original_files
