"""Tests that live tables match batch results regardless of micro-batching, replays or interruptions."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import asc, col, desc, expr

from barloom.operators.cleaning import clean_bars
from barloom.operators.indicators import add_indicators
from barloom.plans.inputs import HOURLY_HOLDOUT
from barloom.sources.stored_table import StoredTable
from barloom.sources.tables import SCHEMAS, read_table
from barloom.streaming.bars import BarHistory, VendorFileHistory
from barloom.streaming.indicators import EnrichedHistory
from barloom.streaming.monitors import ForecastErrorMonitor, VolumeOutlierMonitor
from barloom.streaming.runner import (
    process_available,
    start_stream,
    replay,
    read_parquet_stream,
)
from barloom.streaming.ticks import LatestPrices, TickBars
from tests.support import assert_same_rows


def _apply_shuffled_batches(table, source_df) -> None:
    """Apply round-robin batches out of time and ID order, including one empty and one duplicate batch."""
    rows = source_df.collect()
    for batch_id in (2, 3, 0, 2, 1):
        batch_df = source_df.sparkSession.createDataFrame(
            rows[batch_id::3] if batch_id < 3 else [], source_df.schema
        )
        table.apply(batch_df, f"batch-{batch_id}")


@pytest.mark.parametrize(
    "kind, feed, definition",
    [
        (TickBars, "trade_ticks", "ticks_to_hourly_bars"),
        (LatestPrices, "trade_ticks", "stream_latest_price"),
        (BarHistory, "hourly_bars", "stream_bar_ingest"),
        (EnrichedHistory, "hourly_bars", "bar_indicators"),
        (VendorFileHistory, "bar_files", "stream_vendor_files"),
    ],
)
def test_live_tables_are_independent_of_batching(
    spark, awkward_dir, defined, tmp_path, kind, feed, definition
):
    table = kind(spark, str(tmp_path))
    _apply_shuffled_batches(table, read_table(spark, awkward_dir, feed))
    assert_same_rows(table.read(), defined(definition, awkward_dir))


@pytest.mark.parametrize("kind", [VolumeOutlierMonitor, ForecastErrorMonitor])
def test_monitors_are_independent_of_batching(spark, awkward_dir, tmp_path, kind):
    downloads = read_table(spark, awkward_dir, "hourly_bars")
    shuffled_monitor, single_batch_monitor = (
        kind(spark, str(tmp_path / name), HOURLY_HOLDOUT)
        for name in ("scrambled", "at-once")
    )
    with pytest.raises(FileNotFoundError, match="prepared"):
        single_batch_monitor.apply(downloads, "all")
    for monitor in (shuffled_monitor, single_batch_monitor):
        monitor.prepare(clean_bars(downloads))
    shuffled_monitor.prepare(clean_bars(downloads.limit(0)))
    _apply_shuffled_batches(shuffled_monitor, downloads)
    single_batch_monitor.apply(downloads, "all")
    assert_same_rows(shuffled_monitor.read(), single_batch_monitor.read())


def test_refresh_rewrites_only_rows_from_late_bar_onward(
    spark, awkward_dir, defined, tmp_path
):
    downloads = read_table(spark, awkward_dir, "hourly_bars")
    history = EnrichedHistory(spark, str(tmp_path))
    is_late = expr("series_id = 'MAIN' AND ts = TIMESTAMP_NTZ '2025-06-04 20:00:00'")
    history.apply(downloads.filter(~is_late), "first")
    history.apply(
        downloads.filter(
            is_late | expr("series_id = 'FLAT' OR ts > DATE '2025-06-02'")
        ),
        "late",
    )
    assert history.bars.read_batch("late").groupBy("series_id").count().collect() == [
        ("MAIN", 5)
    ]
    history.apply(downloads, "rerun")
    assert history.bars.read_batch("rerun").isEmpty()
    assert_same_rows(history.read(), defined("bar_indicators", awkward_dir))


@contextmanager
def _corrupt_other_periods(table: StoredTable, *periods: str):
    """Temporarily corrupt all partitions outside the given periods so that reading them fails."""
    files = [
        file
        for file in Path(table.folder).rglob("*.parquet")
        if not file.parent.name.endswith(periods)
    ]
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in files:
        file.write_bytes(b"damaged")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def test_batch_with_late_trade_reads_only_affected_date_partitions(
    spark, sample_dir, defined, tmp_path
):
    trades = read_table(spark, sample_dir, "trade_ticks")
    table = TickBars(spark, str(tmp_path))
    earliest_trade, latest_trade = (
        trades.filter("price < 1e9").orderBy(sort_fn("ts")).first()
        for sort_fn in (asc, desc)
    )
    in_last_batch = (col("tick_id") == earliest_trade.tick_id) | (
        col("ts").cast("date") == latest_trade.ts.date()
    )
    table.apply(
        trades.filter(~in_last_batch | (col("tick_id") == latest_trade.tick_id)),
        "first",
    )
    with _corrupt_other_periods(
        table.ticks, str(earliest_trade.ts.date()), str(latest_trade.ts.date())
    ):
        table.apply(trades.filter(in_last_batch), "last")
    assert_same_rows(table.read(), defined("ticks_to_hourly_bars", sample_dir))


def test_indicators_and_forecast_errors_resume_without_reading_earlier_months(
    spark, awkward_dir, defined, tmp_path
):
    downloads = read_table(spark, awkward_dir, "hourly_bars")
    history = EnrichedHistory(spark, str(tmp_path / "bars"))
    incremental_monitor, single_batch_monitor = (
        ForecastErrorMonitor(spark, str(tmp_path / name), HOURLY_HOLDOUT)
        for name in ("two", "one")
    )
    for monitor in (incremental_monitor, single_batch_monitor):
        monitor.prepare(clean_bars(downloads))
    single_batch_monitor.apply(downloads, "all")
    for live_table, stored_table in (
        (history, history.bars),
        (incremental_monitor, incremental_monitor.closes),
    ):
        live_table.apply(downloads.filter("ts < DATE '2025-06-01'"), "first")
        with _corrupt_other_periods(stored_table, "2025-06-01"):
            live_table.apply(downloads.filter("ts >= DATE '2025-06-01'"), "june")
    assert_same_rows(history.read(), defined("bar_indicators", awkward_dir))
    assert_same_rows(incremental_monitor.read(), single_batch_monitor.read())


def test_old_end_of_day_state_is_read_only_after_long_inactivity(
    spark, awkward_dir, defined, tmp_path
):
    downloads = read_table(spark, awkward_dir, "hourly_bars").filter(
        "series_id = 'MAIN'"
    )
    history = EnrichedHistory(spark, str(tmp_path))
    expected = defined("bar_indicators", awkward_dir)
    history.apply(downloads.filter("ts < DATE '2025-05-21'"), "first")
    with _corrupt_other_periods(history.day_ends, "2025-05-01"):
        history.apply(downloads.filter("ts >= DATE '2025-05-21'"), "on-time")
    assert_same_rows(history.read(), expected[expected.series_id == "MAIN"])

    next_year_bars = downloads.filter("ts < DATE '2025-02-01'").withColumn(
        "ts", expr("ts + INTERVAL 365 DAYS")
    )
    history.apply(next_year_bars, "after-a-silence")
    assert_same_rows(
        history.read(),
        add_indicators(clean_bars(downloads.union(next_year_bars))).drop("bar_id"),
    )


def test_stream_recovers_from_failure_between_writes(
    spark, awkward_dir, defined, tmp_path, monkeypatch
):
    stream = replay(
        read_table(spark, awkward_dir, "trade_ticks"), str(tmp_path / "feed"), batches=3
    )
    table = TickBars(spark, str(tmp_path / "bars"))
    original_merge = StoredTable.merge

    def failing_merge(self, rows, combine, label):
        if label == "stream-1":
            raise ConnectionError("stopped")
        original_merge(self, rows, combine, label)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "merge", failing_merge)
        process_available(stream, table)
    assert table.ticks.has_batch("stream-1") and not table.bars.has_batch("stream-1")
    assert_same_rows(
        process_available(stream, table), defined("ticks_to_hourly_bars", awkward_dir)
    )
    assert table.bars.has_batch("stream-2")


def test_running_stream_picks_up_new_files(spark, awkward_dir, defined, tmp_path):
    downloads = read_table(spark, awkward_dir, "hourly_bars")
    landing_dir = str(tmp_path / "inbox")
    downloads.filter("download_id > 1").write.parquet(landing_dir)
    table = BarHistory(spark, str(tmp_path / "history"))
    query = start_stream(
        read_parquet_stream(spark, landing_dir, SCHEMAS["hourly_bars"], 100),
        table,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        downloads.filter("download_id <= 1").write.parquet(landing_dir, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(table.read(), defined("stream_bar_ingest", awkward_dir))
