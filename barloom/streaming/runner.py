"""Write a stream to a live table in micro-batches.

Late rows must never be dropped, so a watermark cannot be used to bound a state store. State is kept in the stored
tables instead. Writes are idempotent: a batch retried after a failure keeps its label, and the tables skip any
writes already committed under that label.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barloom.sources.folders import count_matches

_MAX_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class LiveTable(ABC):
    """An incrementally updated table in ``folder`` whose result is independent of batch boundaries and order."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process a batch of input rows, unless a batch with this label has already been processed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""


def start_stream(
    stream_df: DataFrame, table: LiveTable, every: str | None = None
) -> StreamingQuery:
    """Write ``stream_df`` to ``table``, triggering at interval ``every`` (e.g. "1 minute") or else with ``availableNow``.

    The checkpoint is stored in the table's folder, so a later call resumes where this one stopped.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.apply(batch_df, f"stream-{batch_id}")
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{table.folder}/progress")
        .trigger(**trigger)
        .start()
    )


def process_available(stream_df: DataFrame, table: LiveTable) -> DataFrame:
    """Process all available input and return the table's result."""
    start_stream(stream_df, table).awaitTermination()
    return table.read()


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with an explicit schema."""
    # Override maxFileAge: by default, new files with a modification time more than a week old are ignored.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay(feed_df: DataFrame, folder: str, batches: int) -> DataFrame:
    """Copy a recorded feed to a new ``folder`` and stream it back in approximately ``batches`` micro-batches."""
    rows_per_batch = max(1, math.ceil(feed_df.count() / batches))
    feed_df.write.option(
        "maxRecordsPerFile", min(rows_per_batch, _MAX_ROWS_PER_FILE)
    ).parquet(folder)
    n_files = count_matches(feed_df.sparkSession, f"{folder}/part-*")
    return read_parquet_stream(
        feed_df.sparkSession, folder, feed_df.schema, max(1, round(n_files / batches))
    )
