"""Resume a stateful computation for each series from the day of its earliest new bar."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from barloom.operators.ordering import last_observation
from barloom.session import cached
from barloom.sources.stored_table import VERSION_COL, StoredTable

DAY_KEYS = ("series_id", "day")

_MAX_MARKET_CLOSURE_DAYS = 14


@contextmanager
def resumed(
    arrivals: DataFrame, rows: StoredTable, day_ends: StoredTable
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each series' latest snapshot before its first day in ``arrivals``, and its stored rows from that day onward.

    All row versions are included, and partitions before the earliest resume date are pruned. The snapshot lookup
    starts with the months around that date and falls back to a full scan only if a series is new or long inactive.
    """
    with cached(
        arrivals.groupBy("series_id").agg(expr("date(min(ts)) AS since"))
    ) as resume_dates_df:

        def read_snapshots_from(start_date: date) -> DataFrame:
            return (
                day_ends.versions(start_date)
                .join(resume_dates_df, "series_id")
                .filter("day < since")
                .drop("since")
            )

        # This also materializes the cache, so Spark knows the actual size and broadcasts it only if it is small.
        earliest_date = next(
            (row.since for row in resume_dates_df.orderBy("since").take(1)), date.max
        )
        snapshots_df = read_snapshots_from(
            date.fromordinal(
                max(earliest_date.toordinal() - _MAX_MARKET_CLOSURE_DAYS, 1)
            )
        )
        if not resume_dates_df.join(snapshots_df, "series_id", "anti").isEmpty():
            snapshots_df = read_snapshots_from(date.min)
        stored_df = (
            rows.versions(earliest_date)
            .join(resume_dates_df, "series_id")
            .filter("ts >= since")
        )
        yield last_observation(snapshots_df, ts=struct("day", VERSION_COL)).drop(
            VERSION_COL
        ), stored_df.drop("since")
