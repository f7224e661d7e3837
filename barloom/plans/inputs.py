"""Date constants and input loaders shared across plans."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.columns import PANEL_KEYS
from barloom.operators.changes import difference
from barloom.operators.cleaning import clean_bars
from barloom.operators.indicators import add_indicators
from barloom.operators.scaling import normalize_by_volatility
from barloom.sources.exports import parse_currency_panel, parse_daily_quotes
from barloom.sources.tables import read_table

# The end of the download period.
AS_OF = datetime(2025, 6, 19)
# Downloads fetched on or after this date are applied incrementally to tables built from earlier downloads.
REFRESH_START = date(2025, 6, 1)
# Start dates of the hourly and monthly holdout sets, which are excluded from training.
HOURLY_HOLDOUT = date(2025, 5, 1)
MONTHLY_HOLDOUT = date(2022, 1, 1)

# Keyword arguments for running an operator on the monthly panel.
MONTHLY = {"keys": PANEL_KEYS, "ts": "price_date"}


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load complete hourly bars, deduplicated by series and timestamp."""
    return clean_bars(read_table(spark, data_dir, "hourly_bars")).drop("bar_id")


def load_enriched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``bars`` and add the six technical indicators."""
    return add_indicators(bars(spark, data_dir))


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed daily quotes, one per series and date."""
    return parse_daily_quotes(read_table(spark, data_dir, "daily_quotes"))


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly prices, one per series, currency and date."""
    return parse_currency_panel(read_table(spark, data_dir, "monthly_prices"))


def load_panel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the panel with ``price_change``, its per-year volatility ``year_sd`` and their ratio ``normalized_change``."""
    differenced = difference(
        load_panel(spark, data_dir), {"price_change": "price"}, **MONTHLY
    )
    return normalize_by_volatility(differenced, "price_change", **MONTHLY)
