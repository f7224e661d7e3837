"""Monitors that evaluate incoming bars against a baseline fitted on the bars before a cutoff.

``prepare`` persists the baseline and must run before the first batch. Subsequent calls are no-ops, so a restarted
stream uses the same baseline as its earlier batches.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    date_sub,
    isnotnull,
    lit,
    max_by,
    posexplode,
    struct,
)

from barloom.columns import BAR_KEYS, KEYS, double_fields_ddl, alias_columns
from barloom.functions.times import DateTimeLike, timestamp
from barloom.functions.windows import ordered_window
from barloom.models.linear import LINEAR_MODEL_SCHEMA, fit_ar, linear_prediction
from barloom.operators.cleaning import (
    blank_incomplete,
    dedupe_keep_first,
    first_arrivals,
)
from barloom.operators.lags import lag_matrix
from barloom.operators.ordering import last_observation, tail_per_series
from barloom.operators.outliers import FENCE_COLUMNS, iqr_fences, is_outside_fences
from barloom.operators.slices import filter_time_range
from barloom.sources.folders import is_complete, require_complete, write_table
from barloom.sources.stored_table import StoredTable
from barloom.streaming.resuming import DAY_KEYS, resumed
from barloom.streaming.runner import LiveTable

_SCORING_STATE_SCHEMA = (
    "series_id string, day date, latest array<double>, last_ts timestamp_ntz,"
    " n_scored long, squared double, absolute double"
)


def _get_first_arrivals(
    downloads_df: DataFrame, cutoff: DateTimeLike, col: str
) -> DataFrame:
    """Return ``col`` for the first version of each bar at or after ``cutoff``, or null if that version is incomplete."""
    recent_df = first_arrivals(
        filter_time_range(downloads_df, cutoff, inclusive="left")
    )
    return blank_incomplete(recent_df).select(*BAR_KEYS, "bar_id", col)


def _dedupe_by_lowest_bar_id(rows: DataFrame) -> DataFrame:
    return dedupe_keep_first(rows, "bar_id")


@dataclass(frozen=True)
class VolumeOutlierMonitor(LiveTable):
    """Detect volume outliers in cleaned bars from ``cutoff`` onward, using IQR fences from each series' earlier bars."""

    cutoff: DateTimeLike

    @property
    def bars(self) -> StoredTable:
        """All evaluated bars with their outlier flag, which can change if a lower ``bar_id`` arrives late."""
        values_ddl = double_fields_ddl(["volume", *FENCE_COLUMNS])
        schema = f"series_id string, ts timestamp_ntz, bar_id long, {values_ddl}, is_outlier boolean"
        return StoredTable(self.spark, f"{self.folder}/bars", schema, BAR_KEYS)

    def prepare(self, clean_bars_df: DataFrame) -> None:
        """Compute and persist the IQR fences for each series."""
        if not is_complete(self.spark, f"{self.folder}/fences"):
            write_table(
                iqr_fences(filter_time_range(clean_bars_df, end=self.cutoff), "volume"),
                f"{self.folder}/fences",
            )

    def fences(self) -> DataFrame:
        """Read the persisted IQR fences."""
        require_complete(self.spark, f"{self.folder}/fences", "prepared fences")
        return self.spark.read.schema(
            f"series_id string, {double_fields_ddl(FENCE_COLUMNS)}"
        ).parquet(f"{self.folder}/fences")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        joined_df = _get_first_arrivals(batch_df, self.cutoff, "volume").join(
            self.fences(), "series_id"
        )
        self.bars.merge(
            joined_df.withColumn("is_outlier", is_outside_fences("volume")),
            _dedupe_by_lowest_bar_id,
            label,
        )

    def read(self) -> DataFrame:
        return self.bars.read().filter("is_outlier").drop("bar_id", "is_outlier")


@dataclass(frozen=True)
class ForecastErrorMonitor(LiveTable):
    """Track one-step forecast errors from ``cutoff`` onward for an AR model fitted on each series' earlier closes.

    A late bar shifts the lags of subsequent bars, so each series is rescored from the day of its earliest new bar.
    """

    cutoff: DateTimeLike
    lags: int = 9

    @property
    def closes(self) -> StoredTable:
        """Close prices from the cutoff onward; null where the first version of the bar is incomplete."""
        schema = "series_id string, ts timestamp_ntz, bar_id long, close_price double"
        return StoredTable(self.spark, f"{self.folder}/closes", schema, BAR_KEYS)

    @property
    def day_ends(self) -> StoredTable:
        """End-of-day snapshots of the scoring state: the ``latest`` closes and the cumulative errors."""
        return StoredTable(
            self.spark,
            f"{self.folder}/day_ends",
            _SCORING_STATE_SCHEMA,
            DAY_KEYS,
            ts="day",
        )

    @property
    def errors(self) -> StoredTable:
        """The latest end-of-day snapshot for each series."""
        return StoredTable(
            self.spark, f"{self.folder}/errors", _SCORING_STATE_SCHEMA, KEYS, ts=None
        )

    def prepare(self, clean_bars_df: DataFrame) -> None:
        """Fit and persist each series' model, along with the closes that seed its first predictions."""
        history_df = filter_time_range(clean_bars_df, end=self.cutoff).select(
            *BAR_KEYS, "close_price"
        )
        latest_closes = F.expr(
            "sort_array(collect_list(struct(ts, close_price))).close_price AS latest"
        )
        initial_state = {
            "day": date_sub(timestamp(self.cutoff).cast("date"), 1),
            "last_ts": lit(None).cast("timestamp_ntz"),
            "n_scored": lit(0).cast("long"),
            **dict.fromkeys(("squared", "absolute"), lit(0.0)),
        }
        seed_df = (
            tail_per_series(history_df, self.lags)
            .groupBy("series_id")
            .agg(latest_closes)
        )
        self.day_ends.upsert(seed_df.withColumns(initial_state), "history")
        if not is_complete(self.spark, f"{self.folder}/models"):
            write_table(
                fit_ar(history_df, "close_price", self.lags), f"{self.folder}/models"
            )

    def models(self) -> DataFrame:
        """Read the persisted models."""
        require_complete(self.spark, f"{self.folder}/models", "prepared models")
        return self.spark.read.schema(
            f"series_id string, {LINEAR_MODEL_SCHEMA}"
        ).parquet(f"{self.folder}/models")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        models_df = self.models()
        incoming_df = _get_first_arrivals(batch_df, self.cutoff, "close_price").join(
            models_df, "series_id", "semi"
        )
        self.closes.merge(incoming_df, _dedupe_by_lowest_bar_id, label)
        with resumed(self.closes.read_batch(label), self.closes, self.day_ends) as (
            snapshots_df,
            stored_df,
        ):
            self.day_ends.upsert(
                self._score(snapshots_df, self.closes.newest(stored_df), models_df),
                label,
            )
        self.errors.upsert(
            last_observation(self.day_ends.read_batch(label), ts="day"), label
        )

    def _score(
        self, snapshots_df: DataFrame, closes_df: DataFrame, models_df: DataFrame
    ) -> DataFrame:
        """Compute end-of-day states from ``snapshots_df`` onward, forward-filling days with only incomplete bars."""
        seed_df = snapshots_df.select(
            "series_id", "day", posexplode("latest").alias("place", "close_price")
        )
        prices_df = seed_df.unionByName(
            closes_df.withColumn("day", F.expr("date(ts)")), allowMissingColumns=True
        )
        prices_df = prices_df.withColumn("order", struct("ts", "place"))
        features_df = lag_matrix(
            prices_df.dropna(subset=["close_price"]),
            "close_price",
            self.lags,
            ts="order",
        )
        abs_error = F.abs(F.col("label") - linear_prediction(F.col("features")))
        latest_closes = array_append(
            F.slice("features", 2, self.lags - 1), F.col("label")
        )
        scored_df = features_df.join(models_df, "series_id").select(
            *DAY_KEYS,
            latest_closes.alias("latest"),
            F.col("ts").alias("last_ts"),
            lit(1).alias("n_scored"),
            (abs_error * abs_error).alias("squared"),
            abs_error.alias("absolute"),
        )
        combined_df = snapshots_df.unionByName(scored_df).unionByName(
            prices_df.select(*DAY_KEYS), allowMissingColumns=True
        )
        agg_exprs = {
            "latest": max_by("latest", struct("last_ts", isnotnull("latest"))),
            "last_ts": F.max("last_ts"),
            **{name: F.sum(name) for name in ("n_scored", "squared", "absolute")},
        }
        daily_df = combined_df.groupBy(*DAY_KEYS).agg(*alias_columns(agg_exprs))
        return daily_df.withColumns(
            {
                name: expr.over(ordered_window(ts="day"))
                for name, expr in agg_exprs.items()
            }
        )

    def read(self) -> DataFrame:
        metrics = "squared / n_scored AS mse", "absolute / n_scored AS mae"
        return (
            self.errors.read()
            .filter("n_scored > 0")
            .selectExpr("series_id", "n_scored", "last_ts", *metrics)
        )
