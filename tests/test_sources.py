"""Tests for reading and writing files. All file contents are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from barloom.columns import BAR_KEYS
from barloom.session import CHECKPOINT_DIR_KEY, new_work_folder, get_shared_folder
from barloom.sources import exports, vendor_files
from barloom.sources.folders import write_table
from barloom.sources.series_csv import (
    read_instrument_csv,
    read_series_csv,
    write_series,
)
from barloom.sources.stored_table import StoredTable
from barloom.sources.tables import read_table
from barloom.streaming.bars import VendorFileHistory
from barloom.streaming.runner import process_available
from tests.awkward_tables import NBSP, QUOTED_KEY
from tests.support import assert_same_rows, collect_column, make_hourly_df

SCHEMA = "ts timestamp_ntz, series_id string, x double"


def test_csv_round_trips_exactly(spark, tmp_path):
    keys = ["", " padded ", QUOTED_KEY, "null", "#comment", '""', "金"]
    values = [0.1 + 0.2, None, 1e-300, -1.7976931348623157e308, 1 / 3, 0.0, 5e-324]
    rows = [
        (datetime(2024, 3, 10, 2, 30, 0, i), *row)
        for i, row in enumerate(zip(keys, values))
    ]
    write_series(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted(read_series_csv(spark, str(tmp_path), SCHEMA).collect()) == rows


def test_csv_has_header_and_is_sorted_by_time(spark, tmp_path):
    write_series(make_hourly_df(spark, stale=[1]), str(tmp_path))
    write_series(make_hourly_df(spark, a=range(300)), str(tmp_path))
    lines_by_file = [
        file.read_text().splitlines() for file in sorted(tmp_path.glob("*.csv"))
    ]
    assert {lines[0] for lines in lines_by_file} == {"ts,series_id,x"}
    assert [
        float(line.split(",")[2]) for lines in lines_by_file for line in lines[1:]
    ] == list(range(300))


def test_instrument_csv_columns_are_read_by_position(spark, tmp_path):
    (tmp_path / "AU.csv").write_text(
        "Datetime,Close,EMA20\n2024-01-02 01:00:00+01:00,101.5,\n"
    )
    rows = read_instrument_csv(spark, str(tmp_path), ["close_price", "ema20"]).collect()
    assert rows == [("AU", datetime(2024, 1, 2), 101.5, None)]


@pytest.mark.parametrize("folder", ["plain", "odd [1] {a,b}*"])
def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path, folder):
    notes_path = tmp_path / folder / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("keep me")
    for target in (notes_path.parent, notes_path):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_table(make_hourly_df(spark, a=[1]), str(target))
    assert notes_path.read_text() == "keep me"


def test_daily_export_columns_are_read_by_header(spark, tmp_path):
    (tmp_path / "AU 1+2.csv").write_text(
        "Date,Open,Price,High,Low,Vol.,Change %\n"
        '01/04/2021,"1,000.00","1,010.00","1,020.00",995.00,12.5K,1.00%\n'
        '01/05/2021,"1,010.00","1,030.20","1,035.00","1,005.00",,2.00%\n'
        '01/06/2021,"1,030.20","1,019.90","1,031.00","1,015.00",1.2M,-1.00%\n'
        "1/6/2021,1,1,1,1,1,1%\n"
    )
    first, second, third = sorted(
        exports.read_daily_quotes(spark, str(tmp_path)).collect()
    )
    assert first == (
        "AU 1+2",
        date(2021, 1, 4),
        1010,
        1000,
        1020,
        995,
        12_500,
        False,
        1,
        1,
    )
    assert (second.volume, second.volume_filled, third.volume) == (
        606_250,
        True,
        1_200_000,
    )


def test_monthly_exports_unpivot_to_one_series_per_currency(spark, tmp_path):
    text = f'Date,USD,EUR,JPY,CNY,RUB\n3/29/2024,"1{NBSP}234,5","987,6",,#N/A,"98{NBSP}765,4"\n'
    (tmp_path / "AG.X.csv").write_text(text, encoding="utf-8")
    prices = {"EUR": 987.6, "RUB": 98765.4, "USD": 1234.5}
    expected = [
        ("AG.X", currency, date(2024, 3, 29), price, 1)
        for currency, price in prices.items()
    ]
    assert (
        sorted(exports.read_currency_panel(spark, str(tmp_path)).collect()) == expected
    )


def test_read_vendor_csv_keeps_first_bar(spark, tmp_path):
    (tmp_path / "aaa 1h.csv").write_text(
        "Price,Close,High,Low,Open,Volume\nTicker,AAA,AAA,AAA,AAA,AAA\nDatetime,,,,,\n"
        "2024-01-02 00:00:00+00:00,101.5,102.0,100.5,101.0,1200\n"
        "2024-01-02 01:00:00+00:00,oops,102.5,101.0,101.5,900\n"
        "2024-01-02 02:00:00-05:00,102.25,103.0,101.5,102.0,\n"
    )
    assert sorted(
        vendor_files.read_vendor_csv(spark, str(tmp_path))
        .drop("file_id", "file_path")
        .collect()
    ) == [
        (4, "AAA", datetime(2024, 1, 2, 0), 101.5, 102, 100.5, 101, 1200),
        (6, "AAA", datetime(2024, 1, 2, 7), 102.25, 103, 101.5, 102, None),
    ]


def test_landing_preserves_audit_results(spark, awkward_dir, tmp_path):
    files_df = read_table(spark, awkward_dir, "bar_files")
    vendor_files.land_files(files_df, str(tmp_path))
    vendor_files.land_files(
        files_df.withColumn("body", lit("landed a second time")), str(tmp_path)
    )
    landed_df = vendor_files.read_landed_files(spark, str(tmp_path))
    assert_same_rows(
        *(
            vendor_files.audit_files(vendor_files.parse_lines(df))
            for df in (landed_df, files_df)
        )
    )


def test_landing_folder_count_is_bounded(spark, tmp_path):
    vendor_files.land_files(
        spark.range(-100, 100).selectExpr("id AS file_id", "'text' AS body"),
        str(tmp_path),
    )
    assert sum(path.is_dir() for path in tmp_path.rglob("*")) <= 16
    assert collect_column(
        vendor_files.read_landed_files(spark, str(tmp_path)), "file_id", "file_id"
    ) == list(range(-100, 100))


def test_overlapping_vendor_files_dedupe_consistently_across_folders_and_streaming(
    spark, tmp_path
):
    results = []
    for folder in (tmp_path / "one", tmp_path / "other 100% é"):
        # The highest-priority file is written last, and each file has more rows than those that sort before it.
        for file_no, name in reversed(
            list(enumerate(["001.csv", "002 b.csv", "002.csv", "later/000.csv"], 1))
        ):
            lines = [
                f"2024-01-02 {i:02}:00:00,{file_no},9,1,1,5" for i in range(file_no)
            ]
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / name).write_text(
                "\n".join(["Price", "Ticker,AAA", "Datetime", *lines])
            )
        bars_df = vendor_files.first_good_lines(
            vendor_files.read_vendor_csv(spark, str(folder))
        )
        assert collect_column(bars_df, "close_price") == [1, 2, 3, 4]
        results.append(bars_df.drop("file_path"))
    assert_same_rows(*results)
    stream_df = vendor_files.read_landed_files_stream(
        spark, str(folder), files_per_batch=2
    )
    assert_same_rows(
        process_available(
            stream_df, VendorFileHistory(spark, str(tmp_path / "history"))
        ),
        results[0],
    )


def test_instrument_ids_round_trip_through_file_names(spark, tmp_path):
    names = [
        "",
        "%",
        "%41",
        "_hidden",
        ".",
        "..",
        "a/b",
        "a:b*?[x]{y}",
        "A+B C",
        "a.csv",
        "x=1",
        QUOTED_KEY,
        "金",
    ]
    records = [
        (name, i, raw_date)
        for name in names
        for i, raw_date in enumerate([None, '"no"\r\ndate,', "1/31/2024"])
    ]
    export_df = spark.createDataFrame(
        records, "series_id string, entry_id long, price_date string"
    ).withColumns(
        {
            currency.lower(): lit("1,5" if currency == "EUR" else None)
            for currency in exports.CURRENCIES
        }
    )
    exports.write_monthly_exports(export_df, str(tmp_path))
    expected = [(name, "EUR", date(2024, 1, 31), 1.5, 3) for name in sorted(names)]
    assert (
        sorted(exports.read_currency_panel(spark, str(tmp_path)).collect()) == expected
    )


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    stored_table = StoredTable(spark, str(tmp_path), SCHEMA, BAR_KEYS)
    assert stored_table.read().isEmpty()
    stored_table.upsert(make_hourly_df(spark, a=[1, 2]), "first")
    return stored_table


def test_upsert_overwrites_existing_rows_and_insert_new_does_not(spark, table):
    snapshot_df = table.read()
    table.upsert(make_hourly_df(spark, a=[None]), "second")
    table.insert_new(make_hourly_df(spark, a=[7, 8, 9]), "third")
    assert collect_column(table.read(), "x") == [None, 2, 9]
    assert collect_column(table.read_batch("third"), "x") == [9]
    assert collect_column(snapshot_df, "x") == [1, 2]


def test_merge_is_idempotent_per_batch(spark, table):
    def sum_by_key(df):
        return df.groupBy(*BAR_KEYS).agg(F.sum("x").alias("x"))

    for _ in range(2):
        table.merge(make_hourly_df(spark, a=[10], b=[5]), sum_by_key, "v1.2")
    assert collect_column(table.read(), "x") == [11, 2, 5]


def test_failed_write_leaves_table_readable_and_can_be_retried(spark, table):
    failing_df = make_hourly_df(spark, a=range(5, 50)).withColumn(
        "x", expr("IF(x = 5, raise_error('lost'), x)")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.upsert(failing_df, "second")
    assert collect_column(table.read(), "x") == [1, 2]
    table.upsert(make_hourly_df(spark, a=[5]), "second")
    assert collect_column(table.read(), "x") == [5, 2]


def test_compaction_preserves_rows_and_committed_batch_ids(spark, table):
    table.upsert(make_hourly_df(spark, a=[5]), "second")
    superseded_folders = table.compact()
    table.upsert(make_hourly_df(spark, a=[1, 2]), "first")
    assert collect_column(table.read(), "x") == [5, 2]
    assert len(superseded_folders) == 2
    assert not any(
        folder in file
        for folder in superseded_folders
        for file in table.read().inputFiles()
    )


def test_compaction_skips_unchanged_partitions(spark, table):
    table.compact()
    january_files = table.read().inputFiles()
    march_df = make_hourly_df(spark, a=[3]).withColumn(
        "ts", expr("ts + INTERVAL 70 DAYS")
    )
    table.upsert(march_df, "second")
    table.upsert(march_df.withColumn("x", lit(4.0)), "third")
    assert [folder.rpartition("/")[2] for folder in table.compact()] == [
        "period=2024-03-01"
    ] * 2
    assert set(january_files) < set(table.read().inputFiles())
    assert collect_column(table.read(), "x") == [1, 2, 4]
    assert collect_column(table.versions(since=date(2024, 3, 20)), "x") == [4]


def test_table_auto_compacts_after_batch_threshold(spark, table):
    compacting_table = replace(table, compact_after=2)
    for value in (3, 4):
        compacting_table.upsert(make_hourly_df(spark, a=[value]), f"batch-{value}")
    assert (
        len({file.rpartition("/")[0] for file in compacting_table.read().inputFiles()})
        == 1
    )
    assert collect_column(compacting_table.read(), "x") == [4, 2]
    assert collect_column(compacting_table.read_batch("batch-4"), "x") == [4]


def test_work_folders_are_under_configured_shared_folder(spark):
    assert new_work_folder(spark, "models").startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    unconfigured_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(unconfigured_session)
