"""Jobs that deduplicate overlapping downloads into a bar history, by full rebuild or incremental merge."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from barloom.columns import BAR_KEYS, BAR_SCHEMA, BAR_VALUES, double_fields_ddl
from barloom.functions.times import DateTimeLike, timestamp
from barloom.operators.cleaning import (
    clean_bars,
    coerce_numeric,
    dedupe_keep_first,
    drop_incomplete,
    first_arrivals,
)
from barloom.operators.ordering import add_row_numbers
from barloom.operators.slices import filter_time_range
from barloom.sources.downloads import LOOKBACK_DAYS, read_bar_batches
from barloom.sources.series_csv import read_series_csv, write_series
from barloom.sources.series_store import (
    publish_series,
    read_published,
    upsert_published,
)
from barloom.sources.stored_table import StoredTable

INGESTED_SCHEMA = f"{BAR_SCHEMA}, chunk_no int, row_no long"
COMBINED_SCHEMA = (
    f"ts timestamp_ntz, series_id string, batch_date date, bar_id long, {double_fields_ddl(BAR_VALUES)},"
    " n_batches long, n_copies long, row_no long"
)


def ingest_downloads(
    spark: SparkSession,
    downloads_path: str,
    output_folder: str,
    end: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Write the first received version of each bar in the lookback window as CSV, and read the result back.

    If the window has no downloads, nothing is written and any existing output is left in place.
    """
    downloads = read_bar_batches(spark, downloads_path, end, lookback_days)
    if downloads.isEmpty():
        return spark.createDataFrame([], INGESTED_SCHEMA)
    history = add_row_numbers(first_arrivals(downloads, chunk_no=F.min("chunk_no")))
    write_series(
        history.select(*BAR_KEYS, *BAR_VALUES, "chunk_no", "row_no"),
        output_folder,
        clustered=True,
    )
    return read_series_csv(spark, output_folder, INGESTED_SCHEMA)


def combine_batches(batches: DataFrame, output_folder: str) -> DataFrame:
    """Write download batches as one deduplicated CSV history, and read the result back.

    For each bar, the entire row with the earliest ``batch_date`` is kept, with ties broken by the lowest ``bar_id``.
    ``n_batches`` and ``n_copies`` count the batches and rows containing it. Nothing is written for empty input.
    """
    spark = batches.sparkSession
    bars = batches.select(*BAR_KEYS, "batch_date", "bar_id", *BAR_VALUES)
    if bars.isEmpty():
        return spark.createDataFrame([], COMBINED_SCHEMA)
    per_batch = dedupe_keep_first(
        bars, "bar_id", [*BAR_KEYS, "batch_date"], n_copies=count("*")
    )
    deduplicated = dedupe_keep_first(
        per_batch, "batch_date", n_batches=count("*"), n_copies=F.sum("n_copies")
    )
    write_series(
        add_row_numbers(coerce_numeric(deduplicated)).drop("n_rows"),
        output_folder,
        clustered=True,
    )
    return read_series_csv(spark, output_folder, COMBINED_SCHEMA)


def publish_history(
    downloads: DataFrame, folder: str, buckets: int | None = None
) -> DataFrame:
    """Publish cleaned bars so that downstream analyses can skip both the cleaning and the shuffle by instrument."""
    publish_series(clean_bars(downloads), folder, buckets)
    return read_published(downloads.sparkSession, folder)


def upsert_history(downloads: DataFrame, folder: str) -> DataFrame:
    """Upsert cleaned bars from newer downloads into the published history, matching on series and timestamp."""
    upsert_published(clean_bars(downloads), folder)
    return read_published(downloads.sparkSession, folder)


def get_insert_only_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return an insert-only history table in which ``batch_week`` records the batch that inserted each row."""
    schema = f"series_id string, ts timestamp_ntz, bar_id long, {double_fields_ddl(BAR_VALUES)}, batch_week date"
    return StoredTable(spark, folder, schema, BAR_KEYS)


def merge_weekly_batches(downloads: DataFrame, table: StoredTable) -> None:
    """Insert new bars in one batch per calendar week of ``fetched_at``, oldest week first.

    A rerun skips weeks that are already merged, unless they have received more downloads since.
    """
    week_start = trunc(col("fetched_at").cast("date"), "week")
    weekly_stats = (
        downloads.groupBy(week_start).agg(count("*"), F.max("bar_id")).collect()
    )
    for week, n_rows, max_id in sorted(weekly_stats):
        batch = filter_time_range(
            downloads, week, week + timedelta(weeks=1), "left", ts="fetched_at"
        )
        table.insert_new(
            first_arrivals(batch).withColumn("batch_week", lit(week)),
            f"{week}_{n_rows}_{max_id}",
        )


def get_upsert_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return a history table of complete bars in which rows from newer runs replace those from older runs."""
    schema = (
        "series_id string, ts timestamp_ntz, bar_id long, fetched_at timestamp_ntz,"
        f" {double_fields_ddl(BAR_VALUES)}, first_fetched_at timestamp_ntz"
    )
    return StoredTable(spark, folder, schema, BAR_KEYS)


def _deduplicate_by_latest_run(versions: DataFrame) -> DataFrame:
    # Bitwise NOT reverses the id order, so max_by selects the lowest id within a run.
    precedence = struct("fetched_at", bitwise_not("bar_id"))
    latest = max_by(struct("bar_id", "fetched_at", *BAR_VALUES), precedence).alias(
        "winner"
    )
    merged = versions.groupBy(*BAR_KEYS).agg(
        latest, F.min("first_fetched_at").alias("first_fetched_at")
    )
    return merged.select(*BAR_KEYS, "winner.*", "first_fetched_at")


def upsert_runs(downloads: DataFrame, table: StoredTable, label: str) -> None:
    """Upsert the complete bars from the given download runs. The order in which runs are applied does not matter."""
    complete_bars = drop_incomplete(coerce_numeric(downloads)).withColumn(
        "first_fetched_at", col("fetched_at")
    )
    table.merge(
        _deduplicate_by_latest_run(complete_bars), _deduplicate_by_latest_run, label
    )


def get_upsert_outcomes(table: StoredTable, since: DateTimeLike) -> DataFrame:
    """Return each bar with the ``outcome`` of the runs at or after ``since``: "kept", "inserted" or "replaced"."""
    start = timestamp(since)
    outcome = when(col("fetched_at") < start, "kept").when(
        col("first_fetched_at") < start, "replaced"
    )
    return (
        table.read()
        .withColumn("outcome", outcome.otherwise("inserted"))
        .drop("first_fetched_at")
    )
