"""A published table that is bucketed by series and sorted by time, so downstream jobs avoid a shuffle.

Windows, aggregations and joins on the series key run directly on the bucket files, and a filter on one series prunes
the scan to a single bucket. Spark reads bucketing metadata only from its catalog, so the schema and bucket spec are
stored alongside the data and used to register the table in new sessions.
"""

import json
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number

from barloom.columns import KEYS, ColumnNames
from barloom.sources.editions import current_edition, new_edition
from barloom.sources.folders import (
    parquet_options,
    qualified_path,
    read_text_file,
    write_text_file,
)


def publish_series(
    df: DataFrame,
    folder: str,
    buckets: int | None = None,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> None:
    """Atomically replace the table in ``folder`` with ``df``. A failed write leaves the table unchanged.

    Each bucket is one file and one task in downstream jobs. ``buckets`` defaults to ``spark.sql.shuffle.partitions``.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    _write_snapshot(df.repartition(buckets, *keys), folder, buckets, keys, ts)


def upsert_published(updates_df: DataFrame, folder: str) -> None:
    """Upsert ``updates_df`` into the table in ``folder`` by series and timestamp, and publish a new snapshot.

    ``updates_df`` must match the table's schema and be unique by series and timestamp. Only the updates are shuffled:
    each task reads one bucket, merges in that bucket's updates and rewrites it. The operation is idempotent.
    """
    existing_df, layout = _load_snapshot(updates_df.sparkSession, folder)
    if sorted(updates_df.dtypes) != sorted(existing_df.dtypes):
        raise ValueError(
            f"The changes must have the published columns {existing_df.dtypes}, not {updates_df.dtypes}"
        )
    buckets = layout["buckets"]
    keys = layout["keys"]
    ts = layout["ts"]
    bucketed_updates_df = updates_df.repartition(buckets, *keys).withColumn(
        "_is_old", lit(False)
    )
    # A union preserves its inputs' partitioning, but Spark detects this only if toDF strips the table qualifier first.
    versions_df = (
        existing_df.toDF(*existing_df.columns)
        .withColumn("_is_old", lit(True))
        .unionByName(bucketed_updates_df)
    )
    version_no = row_number().over(Window.partitionBy(*keys, ts).orderBy("_is_old"))
    merged_df = (
        versions_df.withColumn("_version_no", version_no)
        .filter("_version_no = 1")
        .select(*existing_df.columns)
    )
    _write_snapshot(merged_df, folder, buckets, keys, ts)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest snapshot of the table in ``folder``. Later publishes do not affect the returned DataFrame."""
    return _load_snapshot(spark, folder)[0]


def _write_snapshot(
    df: DataFrame, folder: str, buckets: int, keys: ColumnNames, ts: str
) -> None:
    """Write a bucketed snapshot. Buckets and partitions use the same hash, so equal counts give one bucket per task."""
    spark = df.sparkSession
    with new_edition(spark, folder) as snapshot_dir:
        writer = df.write.bucketBy(buckets, *keys).sortBy(*keys, ts)
        writer.options(**parquet_options(df)).saveAsTable(
            _table_name(snapshot_dir), "parquet", path=_rows(spark, snapshot_dir)
        )
        layout = {
            "schema": df.schema.toDDL(),
            "buckets": buckets,
            "keys": list(keys),
            "ts": ts,
        }
        write_text_file(spark, f"{snapshot_dir}/layout.json", json.dumps(layout))


def _load_snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, dict]:
    snapshot_dir = current_edition(spark, folder, "published table")
    layout = json.loads(read_text_file(spark, f"{snapshot_dir}/layout.json"))
    keys_sql = ", ".join(f"`{key}`" for key in layout["keys"])
    location = _rows(spark, snapshot_dir).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_table_name(snapshot_dir)} ({layout['schema']}) USING parquet"
        f" CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}, `{layout['ts']}`) INTO {int(layout['buckets'])} BUCKETS"
        f" LOCATION '{location}'"
    )
    return spark.table(_table_name(snapshot_dir)), layout


def _table_name(snapshot_dir: str) -> str:
    return f"barloom_{basename(snapshot_dir).replace('-', '_')}"


def _rows(spark: SparkSession, snapshot_dir: str) -> str:
    """Return the fully qualified data path, since Spark resolves relative table paths against the warehouse directory."""
    return qualified_path(spark, f"{snapshot_dir}/rows")
