"""Jobs that load formatted exports into typed tables and build the daily exploratory report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, weekday

from barloom.operators import events, profiles
from barloom.operators.changes import pct_change
from barloom.operators.ordering import flag_swings, sort_by_time
from barloom.sources import exports
from barloom.sources.folders import write_table


def load_quote_export(export: DataFrame, output_folder: str) -> DataFrame:
    """Write and return the typed ``quotes`` table. Rows with invalid dates are quarantined in ``bad_dates``."""
    write_table(
        exports.find_invalid_date_rows(export, "quote_date"),
        f"{output_folder}/bad_dates",
    )
    return write_table(exports.parse_daily_quotes(export), f"{output_folder}/quotes")


def load_panel_export(export: DataFrame, output_folder: str) -> DataFrame:
    """Write and return the long-format ``panel``. Parse failures are quarantined in ``bad_dates`` and ``bad_cells``."""
    write_table(
        exports.find_invalid_date_rows(export, "price_date"),
        f"{output_folder}/bad_dates",
    )
    write_table(exports.find_unparseable_cells(export), f"{output_folder}/bad_cells")
    return write_table(exports.parse_currency_panel(export), f"{output_folder}/panel")


def import_exports(
    spark: SparkSession, daily_folder: str, monthly_folder: str, output_folder: str
) -> DataFrame:
    """Write and return one long-format price table built from the per-instrument CSV exports in both folders."""
    quotes = exports.read_daily_quotes(spark, daily_folder)
    panel = exports.read_currency_panel(spark, monthly_folder)
    return write_table(exports.unpivot_price_history(quotes, panel), output_folder)


def add_daily_returns(quotes: DataFrame) -> DataFrame:
    """Add ``move_pct``, the percent change in price, to typed quotes."""
    return pct_change(quotes, "price", ts="quote_date")


def price_calendar(quotes: DataFrame) -> DataFrame:
    """Return the mean price for each calendar month that has quotes and for all seven days of the week."""
    domains = {"month": (), "weekday": profiles.ALL_WEEKDAYS}
    return profiles.dense_calendar_profile(
        quotes, "price", domains, ts="quote_date"
    ).selectExpr(
        "series_id",
        "calendar_part",
        "bucket_no",
        "n_values AS n_prices",
        "mean_value AS mean_price",
    )


def explore_quotes(
    quotes: DataFrame, macro_events: DataFrame, output_folder: str
) -> DataFrame:
    """Write the report tables ``days``, ``swings``, ``events``, ``price_calendar`` and ``volume_vs_move``.

    Returns ``days``: every quote with its daily return, calendar fields, swing flag and event count. The other tables
    are derived from it, so the export is parsed only once.
    """
    enriched_quotes = events.count_events(
        flag_swings(add_daily_returns(quotes), "move_pct", ts="quote_date"),
        macro_events,
        ts="quote_date",
    ).select(
        "series_id",
        "quote_date",
        "price",
        "volume",
        "move_pct",
        weekday("quote_date").alias("weekday_no"),
        month("quote_date").alias("month_no"),
        "is_swing",
        "n_events",
    )
    days = write_table(enriched_quotes, f"{output_folder}/days")
    events_in_range = events.events_in_span(days, macro_events, ts="quote_date")
    prices = days.selectExpr("series_id", "quote_date AS event_date", "price")
    reports = {
        "swings": sort_by_time(days.filter("is_swing"), ts="quote_date"),
        "events": events_in_range.join(prices, ["series_id", "event_date"], "left"),
        "price_calendar": price_calendar(days),
        "volume_vs_move": profiles.volume_vs_move(days, ts="quote_date"),
    }
    for name, report in reports.items():
        write_table(report, f"{output_folder}/{name}")
    return days
