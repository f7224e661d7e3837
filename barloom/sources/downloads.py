"""Raw hourly bars from the vendor API, downloaded in overlapping chunks over a lookback window."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barloom.functions.times import periods_between, timestamp
from barloom.operators.slices import filter_time_range
from barloom.sources.tables import SCHEMAS

# The vendor serves hourly bars for the last 730 days, at most 60 days per call.
LOOKBACK_DAYS = 730
CHUNK_DAYS = 60


def read_bar_batches(
    spark: SparkSession,
    path: str,
    end: datetime,
    lookback_days: int = LOOKBACK_DAYS,
    chunk_days: int = CHUNK_DAYS,
) -> DataFrame:
    """Read the bars in the ``lookback_days`` before ``end`` and add a zero-based ``chunk_no`` derived from ``ts``."""
    start = end - timedelta(days=lookback_days)
    downloads = filter_time_range(
        spark.read.schema(SCHEMAS["hourly_bars"]).parquet(path), start, end, "left"
    )
    chunk_no = periods_between(timestamp(start), col("ts"), f"{chunk_days} days")
    return downloads.withColumn("chunk_no", chunk_no.cast("int"))


def land_daily_batches(downloads: DataFrame, folder: str) -> None:
    """Append downloads to a landing directory partitioned by ``batch_date``, the date of ``fetched_at``."""
    batches_df = downloads.withColumn(
        "batch_date", col("fetched_at").cast("date")
    ).hint("rebalance", "batch_date")
    batches_df.write.mode("append").partitionBy("batch_date").parquet(folder)


def read_daily_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all batches in a landing directory in a single scan, including the ``batch_date`` partition column."""
    return spark.read.schema(f"{SCHEMAS['hourly_bars']}, batch_date date").parquet(
        folder
    )
