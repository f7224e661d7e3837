"""Hadoop FileSystem helpers for managing output directories on any storage that Spark can write to."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from barloom.columns import ColumnNames

_SUCCESS_MARKER = "_SUCCESS"
# Matches the files and directories left by a completed or interrupted Spark write.
_SPARK_OUTPUT_GLOB = "{part-,target=,outcome=,_temporary,.spark-staging,_SUCCESS}*"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _find_unexpected_entry(spark: SparkSession, path: str) -> str | None:
    """Return the name of an entry in ``path`` that is not Spark output, or None. Fetch a name only if one exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(_SPARK_OUTPUT_GLOB)
    statuses = fs.listStatus(hadoop_path)
    if len(statuses) == len(fs.listStatus(hadoop_path, output_filter)):
        return None
    return next(
        (
            status.getPath().getName()
            for status in statuses
            if not output_filter.accept(status.getPath())
        ),
        None,
    )


def iter_matching_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the names matching a glob in reverse order. They are fetched lazily, so stopping early is cheap."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths matching a glob without fetching their names from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark does and return it as a fully qualified, percent-encoded URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by ``write_text_file``, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. This is atomic, even on an object store."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create a ``_SUCCESS`` marker in ``folder``, as Spark does at the end of a write."""
    create_marker(spark, f"{folder}/{_SUCCESS_MARKER}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a ``_SUCCESS`` marker."""
    fs, marker_path = _get_fs_and_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    return fs.exists(marker_path)


def require_complete(spark: SparkSession, folder: str, description: str) -> None:
    """Raise ``FileNotFoundError`` if ``folder`` is missing or only partially written."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(
            f"No {description} in {folder}: the folder is missing or was not written to its end"
        )


def get_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise ``FileExistsError`` if ``folder`` contains anything but Spark output."""
    if unexpected_name := _find_unexpected_entry(df.sparkSession, folder):
        raise FileExistsError(
            f"{folder} holds {unexpected_name!r}, which is not an earlier result; choose another folder"
        )
    return df.write.mode("overwrite").options(
        **{
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
    )


def parquet_options(df: DataFrame) -> dict[str, bool]:
    """Return options disabling dictionary encoding for doubles: they rarely repeat, and trying it doubles write time."""
    return {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in df.dtypes
        if dtype == "double"
    }


def write_table(
    df: DataFrame, folder: str, partition_by: ColumnNames = ()
) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as Parquet and read it back, so the result is free of ``df``'s lineage."""
    get_overwrite_writer(df, folder).options(**parquet_options(df)).parquet(
        folder, partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(folder)
