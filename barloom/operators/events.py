"""Join dated events to daily series. The events table is manually maintained, and Spark broadcasts it while small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, year

from barloom.columns import KEYS, ColumnNames


def events_in_span(
    df: DataFrame, events: DataFrame, keys: ColumnNames = KEYS, ts: str = "ts"
) -> DataFrame:
    """Join each series to the events with an ``event_date`` between its ``first_date`` and ``last_date``, inclusive.

    The join key is the calendar year, so a series is never compared with events from other years. This key has low
    cardinality, so the join would run in few tasks if the events table grew too large to broadcast.
    """
    date_ranges = df.groupBy(*keys).agg(
        F.min(ts).alias("first_date"), F.max(ts).alias("last_date")
    )
    series_years = date_ranges.withColumn(
        "_year", expr("explode(sequence(year(first_date), year(last_date)))")
    )
    candidates = series_years.join(
        events.withColumn("_year", year("event_date")), "_year"
    )
    return candidates.filter("event_date BETWEEN first_date AND last_date").drop(
        "_year"
    )


def event_prices(df: DataFrame, events: DataFrame, ts: str = "ts") -> DataFrame:
    """Inner join rows to events on the exact date, once per event. There is no fallback to the nearest date."""
    return df.withColumnRenamed(ts, "event_date").join(events, "event_date")


def count_events(df: DataFrame, events: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``n_events``, the number of events on the row's date."""
    daily_counts = events.groupBy(col("event_date").alias(ts)).agg(
        count("*").alias("n_events")
    )
    return df.join(daily_counts, ts, "left").fillna({"n_events": 0})
