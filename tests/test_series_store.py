"""Tests for the bucketed series store: shuffle-free reads, bucket pruning, republishing and upserts."""

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from barloom.cli import main
from barloom.operators.changes import difference
from barloom.operators.charts import chart_summary
from barloom.operators.indicators import add_indicators
from barloom.operators.outliers import repair_outliers
from barloom.operators.stationarity import adf_test
from barloom.sources.series_store import (
    publish_series,
    read_published,
    upsert_published,
)
from barloom.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    collect_column,
    get_physical_plan,
    make_hourly_df,
)


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("store") / "it's 100% here"
    main(
        [
            "publish",
            table_path(awkward_dir, "hourly_bars"),
            str(folder),
            "--buckets",
            "5",
        ]
    )
    return folder


@pytest.fixture
def history(spark, store):
    """Read the published bars in a new session with no existing catalog entry for them."""
    for table in spark.catalog.listTables(pattern="barloom_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return read_published(spark.newSession(), str(store))


def test_each_series_is_stored_in_one_file_sorted_by_time(store, awkward_dir, defined):
    file_pdfs = [pd.read_parquet(file) for file in store.rglob("*.parquet")]
    assert 1 < len(file_pdfs) <= 5
    assert (
        sum(pdf.series_id.nunique() for pdf in file_pdfs)
        == pd.concat(file_pdfs).series_id.nunique()
    )
    assert all(
        pdf.equals(pdf.sort_values(["series_id", "ts"], ignore_index=True))
        for pdf in file_pdfs
    )
    assert_same_rows(
        pd.concat(file_pdfs),
        defined("clean_hourly_bars", awkward_dir).drop(columns="row_no"),
    )


@pytest.mark.parametrize(
    "job",
    [
        chart_summary,
        difference,
        lambda df: add_indicators(df, clustered=True),
        lambda df: repair_outliers(df, "volume"),
        lambda df: adf_test(df, ["close_price"]),
        lambda df: df.join(df.groupBy("series_id").count().hint("merge"), "series_id"),
    ],
)
def test_per_series_jobs_avoid_shuffle(history, job):
    assert "Exchange" not in get_physical_plan(job(history))


def test_shuffle_free_indicators_are_correct_with_small_max_partition_bytes(
    history, awkward_dir, defined
):
    history.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    enriched_df = add_indicators(history.drop("bar_id"), clustered=True)
    assert "Bucketed: true" in get_physical_plan(enriched_df)
    assert_same_rows(enriched_df, defined("bar_indicators", awkward_dir))


def test_series_filter_prunes_to_one_bucket(history):
    assert "SelectedBucketsCount: 1 out of 5" in get_physical_plan(
        chart_summary(history.where("series_id = 'MAIN'"))
    )


def test_chart_command_requires_only_the_store(
    spark, store, awkward_dir, defined, tmp_path
):
    main(["chart", str(store), str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), defined("publish_price_history", awkward_dir)
    )


def test_republish_replaces_table_only_on_success(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No published table"):
        read_published(spark, str(tmp_path))
    publish_series(make_hourly_df(spark, a=[1, 2], gone=[3]), str(tmp_path))
    snapshot_df = read_published(spark, str(tmp_path))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        publish_series(
            make_hourly_df(spark, a=[4]).withColumn(
                "x", expr("IF(x = 4, raise_error('lost'), x)")
            ),
            str(tmp_path),
        )
    assert collect_column(read_published(spark, str(tmp_path)), "x") == [1, 2, 3]
    publish_series(make_hourly_df(spark, a=[5]), str(tmp_path), buckets=2)
    assert collect_column(read_published(spark, str(tmp_path)), "x") == [5]
    assert collect_column(snapshot_df, "x") == [1, 2, 3]


def test_upsert_shuffles_only_updates_and_preserves_bucketing(
    spark, tmp_path, monkeypatch
):
    folder = str(tmp_path)
    plans = []
    get_writer = type(spark.range(0)).write.fget
    publish_series(make_hourly_df(spark, a=[1, 2, 3], b=[4], c=[5]), folder, buckets=5)
    snapshot_df = read_published(spark, folder)
    updates_df = make_hourly_df(spark, a=[None], b=[6, 7], new=[8])
    monkeypatch.setattr(
        type(snapshot_df),
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or get_writer(df)),
    )
    for columns in (updates_df.columns, updates_df.columns[::-1]):
        upsert_published(updates_df.select(*columns), folder)
        upserted_df = read_published(spark, folder)
        assert plans[-1].count("hashpartitioning") == 1
        assert collect_column(upserted_df, "x") == [None, 2, 3, 6, 7, 5, 8]
        assert collect_column(upserted_df.where("series_id = 'b'"), "x") == [6, 7]
    series_by_file = [
        pd.read_parquet(file).series_id.unique() for file in upserted_df.inputFiles()
    ]
    assert sorted(
        series_id for series_ids in series_by_file for series_id in series_ids
    ) == ["a", "b", "c", "new"]
    assert collect_column(snapshot_df, "x") == [1, 2, 3, 4, 5]
    with pytest.raises(ValueError, match="published columns"):
        upsert_published(updates_df.withColumn("x", col("x").cast("string")), folder)
