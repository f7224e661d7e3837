"""Streaming plans that replay a recorded feed and return the resulting table."""

import math

from pyspark.sql import DataFrame, SparkSession

from barloom.columns import BAR_KEYS, INDICATORS
from barloom.operators.cleaning import clean_bars
from barloom.plans.inputs import HOURLY_HOLDOUT
from barloom.session import new_work_folder
from barloom.sources.tables import read_table
from barloom.sources.vendor_files import land_files, read_landed_files_stream
from barloom.streaming.bars import BarHistory, VendorFileHistory
from barloom.streaming.indicators import EnrichedHistory
from barloom.streaming.monitors import ForecastErrorMonitor, VolumeOutlierMonitor
from barloom.streaming.runner import process_available, replay
from barloom.streaming.ticks import LatestPrices, TickBars

_NUM_BATCHES = 3


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay(
        read_table(spark, data_dir, table), new_work_folder(spark, "feed"), _NUM_BATCHES
    )


def stream_ticks_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a trade stream into hourly bars, including all late trades and deduplicating redeliveries."""
    return process_available(
        _replay_table(spark, data_dir, "trade_ticks"),
        TickBars(spark, new_work_folder(spark, "tick-bars")),
    )


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each instrument's latest trade and its price change since the previous trading day."""
    return process_available(
        _replay_table(spark, data_dir, "trade_ticks"),
        LatestPrices(spark, new_work_folder(spark, "prices")),
    )


def stream_bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream downloads into a bar history table, tracking the version count of each bar."""
    return process_available(
        _replay_table(spark, data_dir, "hourly_bars"),
        BarHistory(spark, new_work_folder(spark, "history")),
    )


def stream_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream vendor files from a landing directory into a bar history table."""
    files = read_table(spark, data_dir, "bar_files")
    landing_dir = new_work_folder(spark, "landing")
    land_files(files, landing_dir)
    file_stream = read_landed_files_stream(
        spark, landing_dir, max(1, math.ceil(files.count() / _NUM_BATCHES))
    )
    return process_available(
        file_stream, VendorFileHistory(spark, new_work_folder(spark, "history"))
    )


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update indicators as downloads arrive, recomputing the rows that follow a late bar."""
    history = EnrichedHistory(spark, new_work_folder(spark, "enriched"))
    return process_available(
        _replay_table(spark, data_dir, "hourly_bars"), history
    ).select(*BAR_KEYS, "close_price", *INDICATORS)


def stream_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect volume outliers in incoming bars, using each instrument's earlier history as the baseline."""
    monitor = VolumeOutlierMonitor(
        spark, new_work_folder(spark, "volume-monitor"), HOURLY_HOLDOUT
    )
    monitor.prepare(clean_bars(read_table(spark, data_dir, "hourly_bars")))
    return process_available(_replay_table(spark, data_dir, "hourly_bars"), monitor)


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a saved autoregressive model's running errors on incoming bars to show when it needs refitting."""
    monitor = ForecastErrorMonitor(
        spark, new_work_folder(spark, "error-monitor"), HOURLY_HOLDOUT
    )
    monitor.prepare(clean_bars(read_table(spark, data_dir, "hourly_bars")))
    return process_available(_replay_table(spark, data_dir, "hourly_bars"), monitor)
