"""Helpers for files named by key, such as one CSV file per instrument."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.types import StringType

from barloom.columns import ColumnNames
from barloom.sources.folders import create_folder, qualified_uri
from barloom.sources.named_file_sink import EMPTY_NAME, NamedFileSink


def write_named_files(
    df: DataFrame, folder: str, suffix: str, header: str = ""
) -> None:
    """Write the ``text`` column to UTF-8 files named ``name`` + ``suffix``, sharded into subdirectories of ``folder``.

    Each file's rows must be contiguous within one partition. Files are published only after all have been written,
    and each atomically replaces any existing file with the same name.
    """
    spark = df.sparkSession
    # Spark resolves Python data sources in the thread's active session, which may differ from the DataFrame's session.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(NamedFileSink)
    writer = (
        df.select("name", "text").write.format(NamedFileSink.name()).mode("overwrite")
    )
    writer.options(
        uri=_prepare_output_folder(spark, folder), suffix=suffix, header=header
    ).save()


def add_named_files(df: DataFrame, folder: str, suffix: str) -> None:
    """Write immutable files like ``write_named_files``, but skip any that already exist.

    This makes task retries idempotent, so each task commits its own files and the driver does not have to move any.
    """
    files_df = df.select("name", "text")
    sink = NamedFileSink(
        {"uri": _prepare_output_folder(df.sparkSession, folder), "suffix": suffix}
    )
    schema = files_df.schema

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = sink.writer(schema, overwrite=False)
        writer.commit([writer.write(batches)])
        return iter(())

    files_df.mapInArrow(write_partition, schema).write.format("noop").mode(
        "append"
    ).save()


def write_instrument_files(
    df: DataFrame,
    folder: str,
    header: ColumnNames,
    cols: list[Column],
    order_col: str,
    clustered: bool = False,
) -> None:
    """Write ``header`` and ``cols`` to one CSV file per ``series_id``, named after it, overwriting any existing one.

    Other instruments' files are unaffected. Set ``clustered`` to skip a shuffle and a sort if each series is already
    in a single partition and sorted by ``order_col``, as it is after ``add_indicators``.
    """
    sorted_df = (
        df
        if clustered
        else df.repartition("series_id").sortWithinPartitions("series_id", order_col)
    )
    dtypes = [field.dataType for field in df.select(*cols).schema]
    csv_fields = [
        _quote_csv_field(col) if isinstance(dtype, StringType) else col.cast("string")
        for col, dtype in zip(cols, dtypes)
    ]
    csv_line = concat(
        array_join(array(*csv_fields), ",", null_replacement=""), lit("\n")
    )
    lines_df = sorted_df.select(
        F.col("series_id").alias("name"), csv_line.alias("text")
    )
    write_named_files(lines_df, folder, ".csv", ",".join(header) + "\n")


def percent_decode(text: Column) -> Column:
    """Percent-decode ``text``, returning it unchanged if the encoding is invalid."""
    # This runs for every row and most names contain no escapes, so decode only when needed.
    return coalesce(
        when(text.contains("%"), try_url_decode(replace(text, lit("+"), lit("%2B")))),
        text,
    )


def series_id_from_file_name() -> Column:
    """Derive ``series_id`` from a per-instrument file's name by stripping the extension and percent-decoding it."""
    file_name = F.col("_metadata.file_name")
    encoded_stem = regexp_replace(file_name, r"\.[^.]*\z", "")
    # Spark adds its own layer of percent-encoding to the file name.
    stem = percent_decode(encoded_stem)
    decoded_stem = when(stem == EMPTY_NAME, "").otherwise(percent_decode(stem))
    # Decoding evaluates the regex six times per row, so skip it for names without escapes.
    return (
        when(file_name.contains("%"), decoded_stem)
        .otherwise(encoded_stem)
        .alias("series_id")
    )


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the directory and return its PyArrow-compatible URI."""
    create_folder(spark, folder)
    return re.sub("^s3a:", "s3:", qualified_uri(spark, folder))


def _quote_csv_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)
