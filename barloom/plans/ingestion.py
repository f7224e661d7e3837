"""Ingestion of hourly bars from downloads and vendor files into history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from barloom.columns import BAR_KEYS, BAR_VALUES, INDICATORS
from barloom.functions.times import to_naive_utc
from barloom.jobs import enrich, ingest
from barloom.jobs.refresh import refresh_files
from barloom.operators import profiles
from barloom.operators.charts import chart_summary
from barloom.operators.cleaning import clean_bars
from barloom.operators.ordering import add_row_numbers
from barloom.operators.slices import filter_time_range
from barloom.plans import inputs
from barloom.session import truncate_lineage, new_work_folder
from barloom.sources import vendor_files
from barloom.sources.downloads import land_daily_batches, read_daily_batches
from barloom.sources.tables import read_table, table_path
from barloom.streaming.indicators import EnrichedHistory


def _split_downloads_at_refresh(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    downloads = read_table(spark, data_dir, "hourly_bars")
    return (
        filter_time_range(downloads, end=inputs.REFRESH_START, ts="fetched_at"),
        filter_time_range(
            downloads, start=inputs.REFRESH_START, inclusive="left", ts="fetched_at"
        ),
    )


def ingest_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the last 730 days of downloads to CSV as one ordered history per instrument, then read it back."""
    work_dir = new_work_folder(spark, "ingested")
    history = ingest.ingest_downloads(
        spark, table_path(data_dir, "hourly_bars"), work_dir, inputs.AS_OF
    )
    return history.select(*BAR_KEYS, *BAR_VALUES, "chunk_no", "row_no")


def stack_download_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land daily batches and merge them into ordered per-instrument histories, deduplicating by earliest batch."""
    work_dir = new_work_folder(spark, "batches")
    land_daily_batches(
        read_table(spark, data_dir, "hourly_bars"), f"{work_dir}/landing"
    )
    history = ingest.combine_batches(
        read_daily_batches(spark, f"{work_dir}/landing"), f"{work_dir}/history"
    )
    return history.select(*BAR_KEYS, *history.drop(*BAR_KEYS).columns)


def clean_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete bars used by all hourly analyses, deduplicated by first arrival and with row numbers."""
    return add_row_numbers(clean_bars(read_table(spark, data_dir, "hourly_bars"))).drop(
        "n_rows"
    )


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each instrument's raw downloads for duplicates, revisions, late or invalid bars, and gaps."""
    return profiles.audit_downloads(read_table(spark, data_dir, "hourly_bars"))


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the instruments that have hourly bars, with their metal, coverage and latest close."""
    return profiles.list_series(
        inputs.bars(spark, data_dir), read_table(spark, data_dir, "instruments")
    )


def metal_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available metals, each with its primary instrument and that instrument's latest close."""
    return profiles.list_metals(series_catalog(spark, data_dir))


def read_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid vendor file lines into typed bars, each traceable to its source file and line."""
    return vendor_files.get_valid_bars(
        vendor_files.parse_lines(read_table(spark, data_dir, "bar_files"))
    ).drop("file_path")


def vendor_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor file's acceptance status and the processing outcomes of its lines."""
    return enrich.audit_vendor_files(
        read_table(spark, data_dir, "bar_files"), new_work_folder(spark, "file-audit")
    )


def enrich_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert vendor files to enriched CSV: one clean bar per instrument and timestamp, with six indicators."""
    work_dir = new_work_folder(spark, "enrichment")
    vendor_files.land_files(
        read_table(spark, data_dir, "bar_files"), f"{work_dir}/landing"
    )
    enriched = enrich.enrich_vendor_folder(
        spark, f"{work_dir}/landing", f"{work_dir}/enriched"
    )
    return enriched.select(*BAR_KEYS, *BAR_VALUES, *INDICATORS)


def enriched_csv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value and indicator columns of the enriched CSV for each instrument."""
    enriched = enrich.write_enriched_csv(
        inputs.bars(spark, data_dir), new_work_folder(spark, "enriched")
    )
    return profiles.profile_table(enriched, [*BAR_VALUES, *INDICATORS])


def merge_new_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weekly batches into an insert-only history table, leaving existing bars unchanged."""
    table = ingest.get_insert_only_table(spark, new_work_folder(spark, "history"))
    ingest.merge_weekly_batches(read_table(spark, data_dir, "hourly_bars"), table)
    return table.read()


def upsert_refetched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer runs to replace partial and revised bars, and return the history with each bar's outcome."""
    table = ingest.get_upsert_table(spark, new_work_folder(spark, "history"))
    initial_batch, refresh_batch = _split_downloads_at_refresh(spark, data_dir)
    ingest.upsert_runs(initial_batch, table, "first-load")
    ingest.upsert_runs(refresh_batch, table, "refresh")
    return ingest.get_upsert_outcomes(table, inputs.REFRESH_START)


def refresh_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored enriched table with newer downloads; ``is_new`` flags the bars added by the refresh."""
    history = EnrichedHistory(spark, new_work_folder(spark, "enriched"))
    initial_batch, refresh_batch = _split_downloads_at_refresh(spark, data_dir)
    history.apply(initial_batch, "first-load")
    existing_keys = history.read().select(*BAR_KEYS, lit(False).alias("is_new"))
    history.apply(refresh_batch, "refresh")
    refreshed = history.read().select(*BAR_KEYS, "close_price", *INDICATORS)
    return refreshed.join(existing_keys, list(BAR_KEYS), "left").fillna(
        {"is_new": True}
    )


def refresh_instrument_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each instrument's enriched file twice; ``n_old_bars`` is its row count after the first refresh."""
    work_dir, (initial_batch, _) = new_work_folder(
        spark, "files"
    ), _split_downloads_at_refresh(spark, data_dir)
    output_dirs = f"{work_dir}/bars", f"{work_dir}/enriched"
    initial_bars = refresh_files(
        initial_batch, *output_dirs, to_naive_utc(inputs.REFRESH_START)
    )
    initial_counts = truncate_lineage(
        initial_bars.groupBy("series_id").agg(count("*").alias("n_old_bars"))
    )
    refreshed = refresh_files(
        read_table(spark, data_dir, "hourly_bars"), *output_dirs, inputs.AS_OF
    )
    return refreshed.join(initial_counts, "series_id", "left").fillna({"n_old_bars": 0})


def publish_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history by instrument and time, and return each instrument's chart statistics for five periods."""
    history = ingest.publish_history(
        read_table(spark, data_dir, "hourly_bars"), new_work_folder(spark, "published")
    )
    return chart_summary(history)


def revise_published_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer downloads into a published, bucketed history without shuffling the stored bars."""
    work_dir, (initial_batch, refresh_batch) = new_work_folder(
        spark, "published"
    ), _split_downloads_at_refresh(spark, data_dir)
    ingest.publish_history(initial_batch, work_dir)
    return ingest.upsert_history(refresh_batch, work_dir)
