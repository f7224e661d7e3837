"""Live views of the trade feed that handle late-arriving and duplicate trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, struct

from barloom.columns import BAR_KEYS, BAR_VALUES, KEYS, double_fields_ddl
from barloom.functions.numeric import finite_or_null, percent_change
from barloom.operators.bars import merge_partial_bars, partial_bars
from barloom.operators.cleaning import clean_ticks
from barloom.sources.stored_table import StoredTable
from barloom.streaming.runner import LiveTable


class TickBars(LiveTable):
    """Hourly bars aggregated from all trades. Redeliveries are deduplicated against ``ticks`` with no time limit."""

    @property
    def ticks(self) -> StoredTable:
        schema = "tick_id long, series_id string, ts timestamp_ntz, price double, quantity long"
        return StoredTable(
            self.spark, f"{self.folder}/ticks", schema, ("tick_id",), period="day"
        )

    @property
    def bars(self) -> StoredTable:
        sort_key_ddl = "struct<ts: timestamp_ntz, tick_id: long>"
        schema = (
            f"series_id string, ts timestamp_ntz, {double_fields_ddl(BAR_VALUES)}, n_ticks long,"
            f" first_tick {sort_key_ddl}, last_tick {sort_key_ddl}"
        )
        return StoredTable(self.spark, f"{self.folder}/bars", schema, BAR_KEYS)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.ticks.insert_new(clean_ticks(batch_df), label)
        # Read the new trades back from storage so they are identical if the batch is retried between the two writes.
        self.bars.merge(
            partial_bars(self.ticks.read_batch(label)), merge_partial_bars, label
        )

    def read(self) -> DataFrame:
        return self.bars.read().drop("first_tick", "last_tick")


def _get_last_two_closes(ticks_df: DataFrame) -> DataFrame:
    """Return the last ``tick`` of each of the two latest trading days per series, newest first."""
    daily_df = ticks_df.groupBy("series_id", expr("date(tick.ts)")).agg(
        F.max("tick").alias("tick")
    )
    return daily_df.groupBy("series_id").agg(
        expr("slice(sort_array(collect_list(tick), false), 1, 2) AS closes")
    )


class LatestPrices(LiveTable):
    """The latest trade for each instrument and its percent change from the previous trading day's close."""

    @property
    def closes(self) -> StoredTable:
        schema = "series_id string, closes array<struct<ts: timestamp_ntz, tick_id: long, price: double>>"
        return StoredTable(self.spark, f"{self.folder}/closes", schema, KEYS, ts=None)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        def merge_closes(df: DataFrame) -> DataFrame:
            return _get_last_two_closes(
                df.select("series_id", explode("closes").alias("tick"))
            )

        # Duplicates do not affect which trade is the latest, so no deduplication is needed.
        valid_df = batch_df.filter(finite_or_null("price").isNotNull())
        ticks_df = valid_df.select(
            "series_id", struct("ts", "tick_id", "price").alias("tick")
        )
        self.closes.merge(_get_last_two_closes(ticks_df), merge_closes, label)

    def read(self) -> DataFrame:
        trade_exprs = [
            f"closes[0].{field} AS {field}" for field in ("tick_id", "ts", "price")
        ]
        latest_df = self.closes.read().selectExpr(
            "series_id", *trade_exprs, "get(closes, 1).price AS previous_close"
        )
        return latest_df.withColumn(
            "move_pct", percent_change(col("price"), col("previous_close"))
        )
