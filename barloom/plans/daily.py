"""Exploratory analysis of daily quotes: large price moves, macro events, calendar effects and volume."""

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs import exploration
from barloom.operators import events, ordering, profiles
from barloom.plans import inputs
from barloom.session import new_work_folder
from barloom.sources import exports
from barloom.sources.tables import read_table

_EVENT_KEYS = ("series_id", "macro_id", "event_date", "event_label")


def _load_daily_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return exploration.add_daily_returns(inputs.load_quotes(spark, data_dir))


def load_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the formatted daily export as a typed table, converting volumes to units and filling missing volumes."""
    return exploration.load_quote_export(
        read_table(spark, data_dir, "daily_quotes"), new_work_folder(spark, "quotes")
    )


def import_price_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily and monthly exports as per-instrument CSVs and import them into a typed long-format table."""
    work_dir = new_work_folder(spark, "exports")
    exports.write_daily_exports(
        read_table(spark, data_dir, "daily_quotes"), f"{work_dir}/daily"
    )
    exports.write_monthly_exports(
        read_table(spark, data_dir, "monthly_prices"), f"{work_dir}/monthly"
    )
    return exploration.import_exports(
        spark, f"{work_dir}/daily", f"{work_dir}/monthly", f"{work_dir}/prices"
    )


def explore_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the daily report and return its main table, with large price moves and event days flagged."""
    quotes = inputs.load_quotes(spark, data_dir)
    macro_events = read_table(spark, data_dir, "macro_events")
    return exploration.explore_quotes(
        quotes, macro_events, new_work_folder(spark, "daily-report")
    )


def top_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's ten best and ten worst days by percentage change."""
    swings = ordering.top_swings(
        _load_daily_moves(spark, data_dir), "move_pct", ts="quote_date"
    )
    return swings.select(
        "series_id", "side", "swing_rank", "quote_date", "price", "move_pct"
    )


def events_in_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the macro events within each instrument's quote date range."""
    quotes = inputs.load_quotes(spark, data_dir)
    macro_events = read_table(spark, data_dir, "macro_events")
    return events.events_in_span(quotes, macro_events, ts="quote_date").select(
        *_EVENT_KEYS, "first_date", "last_date"
    )


def event_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's price and percentage change on the exact date of each macro event."""
    daily_returns = _load_daily_moves(spark, data_dir)
    macro_events = read_table(spark, data_dir, "macro_events")
    return events.event_prices(daily_returns, macro_events, ts="quote_date").select(
        *_EVENT_KEYS, "price", "move_pct"
    )


def daily_price_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean daily price by month and by weekday."""
    return exploration.price_calendar(inputs.load_quotes(spark, data_dir))


def volume_vs_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price move in 20 volume bins to show whether high-volume days have larger moves."""
    return profiles.volume_vs_move(_load_daily_moves(spark, data_dir), ts="quote_date")
