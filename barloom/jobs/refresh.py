"""Recurring refresh of the CSV files read by downstream tools: a bar file and an enriched file per instrument."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from barloom.columns import BAR_VALUES
from barloom.operators.cleaning import drop_incomplete, first_arrivals
from barloom.operators.indicators import add_indicators
from barloom.operators.slices import filter_time_range
from barloom.sources.downloads import LOOKBACK_DAYS
from barloom.sources.series_csv import read_instrument_csv, write_instrument_csv


def refresh_files(
    downloads: DataFrame,
    bar_folder: str,
    enriched_folder: str,
    end: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Overwrite each instrument's two files with the ``lookback_days`` before ``end``, and return the enriched data.

    The bar file holds the first received version of each bar, complete or not. The enriched file holds the complete
    bars from the bar file, with indicators recomputed from the first of them. If there is nothing to write, for
    example for an instrument that no longer trades, the existing file is left in place.

    All bar files are enriched, not just the new ones, so a refresh also recovers from an interrupted run.
    """
    if bar_folder.rstrip("/") == enriched_folder.rstrip("/"):
        raise ValueError(
            "Bar files and enriched files have the same names, so they need different folders"
        )
    recent_downloads = filter_time_range(
        downloads, end - timedelta(days=lookback_days), end, "left"
    )
    write_instrument_csv(first_arrivals(recent_downloads), bar_folder, BAR_VALUES)
    bars = drop_incomplete(
        read_instrument_csv(downloads.sparkSession, bar_folder, BAR_VALUES)
    )
    write_instrument_csv(add_indicators(bars), enriched_folder, clustered=True)
    return read_instrument_csv(downloads.sparkSession, enriched_folder)
