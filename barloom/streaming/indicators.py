"""An enriched bar table, updated incrementally from downloads, including late-arriving data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, first, isnotnull, lead

from barloom.columns import BAR_KEYS, BAR_VALUES, INDICATORS, double_fields_ddl
from barloom.functions.windows import ordered_window, expanding_window
from barloom.operators.cleaning import (
    blank_incomplete,
    dedupe_keep_first,
    drop_incomplete,
    first_arrivals,
)
from barloom.operators.indicators import STATE_COLUMN, resume_indicators
from barloom.sources.stored_table import StoredTable
from barloom.streaming.resuming import DAY_KEYS, resumed
from barloom.streaming.runner import LiveTable

# Each task writes its own files, so require a minimum row count per additional task to avoid small files.
_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 750_000
_MIN_TASKS = 2


class EnrichedHistory(LiveTable):
    """Cleaned bars from all downloads, enriched with six indicators.

    The small ``day_ends`` table stores end-of-day snapshots of the moving-average state. A batch therefore recomputes
    only the affected series, from the day of their earliest new bar, and rewrites rows only from the first change
    onward. Incomplete first versions of a bar are also stored, because they still take precedence over later versions.
    """

    @property
    def bars(self) -> StoredTable:
        values_ddl = double_fields_ddl([*BAR_VALUES, *INDICATORS])
        schema = f"series_id string, ts timestamp_ntz, bar_id long, {values_ddl}, {STATE_COLUMN} array<double>"
        return StoredTable(self.spark, f"{self.folder}/bars", schema, BAR_KEYS)

    @property
    def day_ends(self) -> StoredTable:
        schema = f"series_id string, day date, {STATE_COLUMN} array<double>"
        return StoredTable(
            self.spark, f"{self.folder}/day_ends", schema, DAY_KEYS, ts="day"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        helper_cols = {
            "is_changed": bool_or("is_changed").over(expanding_window()),
            "next_ts": lead("ts").over(ordered_window()),
        }
        with resumed(batch_df, self.bars, self.day_ends) as (snapshots_df, stored_df):
            n_tasks = self._task_count(batch_df.count() + stored_df.count())
            replay_df = self._rows_to_replay(
                blank_incomplete(first_arrivals(batch_df)),
                snapshots_df,
                stored_df,
                n_tasks,
            )
            changed_df = resume_indicators(
                replay_df.withColumns(helper_cols).sortWithinPartitions(*BAR_KEYS)
            ).filter("is_changed")
            end_of_day_state = expr(
                f"IF(date(next_ts) = date(ts), NULL, {STATE_COLUMN})"
            )
            self.bars.upsert(
                changed_df.withColumn(STATE_COLUMN, end_of_day_state).drop(
                    *helper_cols
                ),
                label,
                rebalance=False,
            )
        # Read the states back from storage so they are identical if the batch is retried between the two writes.
        states_df = self.bars.read_batch(label).filter(isnotnull(STATE_COLUMN))
        self.day_ends.upsert(
            states_df.selectExpr("series_id", "date(ts) AS day", STATE_COLUMN), label
        )

    def _task_count(self, n_rows: int) -> int:
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
        )
        return max(math.ceil(n_rows / _MAX_ROWS_PER_TASK), parallelism, _MIN_TASKS)

    @staticmethod
    def _rows_to_replay(
        incoming_df: DataFrame,
        snapshots_df: DataFrame,
        stored_df: DataFrame,
        n_tasks: int,
    ) -> DataFrame:
        """Return each series' deduplicated bars from its resume point, preceded by a row with only the prior state.

        Deduplication, the indicator calculation and the write share a single shuffle by series.
        """
        snapshots_df = snapshots_df.selectExpr(
            "series_id", "cast(day AS timestamp_ntz) AS ts", STATE_COLUMN
        )
        existing_df = stored_df.select(
            *incoming_df.columns, col("bar_id").alias("stored_id")
        )
        candidates_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
        combined_df = candidates_df.unionByName(
            snapshots_df, allowMissingColumns=True
        ).repartition(n_tasks, "series_id")
        # A snapshot is from an earlier day than all bars in its series, so it never shares a deduplication key with one.
        agg_exprs = {
            "is_changed": expr("min(bar_id) IS DISTINCT FROM min(stored_id)"),
            STATE_COLUMN: first(STATE_COLUMN),
        }
        return dedupe_keep_first(combined_df, "bar_id", **agg_exprs).drop("stored_id")

    def read(self) -> DataFrame:
        # Incomplete bars are stored with all prices null, so checking only the close suffices and allows column pruning.
        return drop_incomplete(self.bars.read(), ["close_price"]).drop(
            "bar_id", STATE_COLUMN
        )
