"""Tests for job outputs and job behavior on reruns, interruptions and misconfiguration."""

import json
import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, expr, lit

from barloom.cli import main
from barloom.forecasters.close import CloseForecaster
from barloom.jobs import enrich, exploration, ingest, studies
from barloom.jobs.full_run import ForecastPipeline
from barloom.models.arima_estimation import Order
from barloom.operators.features import build_close_history, add_scaled_calendar_features
from barloom.operators.grids import HOURS
from barloom.plans import inputs
from barloom.session import truncate_lineage
from barloom.sources import exports
from barloom.sources.downloads import land_daily_batches, read_daily_batches
from barloom.sources.folders import write_table
from barloom.sources.series_csv import write_instrument_csv
from barloom.sources.tables import read_table, table_path
from barloom.sources.vendor_files import land_files
from barloom.streaming.bars import VendorFileHistory
from tests import brute_force
from tests.awkward_tables import FIRST_ID
from tests.support import assert_rows, assert_same_rows, get_physical_plan, to_pandas


def _read_files(folder: Path) -> dict[Path, bytes]:
    return {file: file.read_bytes() for file in folder.rglob("*") if file.is_file()}


def _counts(spark, folder: Path, col: str) -> dict:
    return dict(spark.read.parquet(str(folder)).groupBy(col).count().collect())


@pytest.fixture(scope="module")
def enriched(spark, awkward_dir):
    return truncate_lineage(inputs.load_enriched_bars(spark, awkward_dir))


@pytest.fixture(scope="module")
def unsaved_model(enriched):
    return truncate_lineage(CloseForecaster().fit(enriched))


def test_ingest_is_idempotent_and_skips_empty_writes(spark, awkward_dir, tmp_path):
    downloads_path = table_path(awkward_dir, "hourly_bars")
    folder = tmp_path / "history"
    assert ingest.ingest_downloads(
        spark, downloads_path, str(folder), datetime(2020, 1, 1)
    ).isEmpty()
    assert not folder.exists()
    first_result = ingest.ingest_downloads(
        spark, downloads_path, str(folder), inputs.AS_OF, 30
    ).toArrow()
    assert_same_rows(
        ingest.ingest_downloads(spark, downloads_path, str(folder), inputs.AS_OF, 30),
        first_result,
    )
    files_before = _read_files(folder)
    ingest.ingest_downloads(spark, downloads_path, str(folder), datetime(2020, 1, 1))
    assert _read_files(folder) == files_before


def test_combine_batches_ignores_empty_batches_and_column_order(
    spark, awkward_dir, defined, tmp_path
):
    downloads = read_table(spark, awkward_dir, "hourly_bars")
    folder = tmp_path / "history"
    landing_dir = f"{tmp_path}/in"
    write_table(downloads.limit(0), f"{landing_dir}/batch_date=2020-01-01")
    assert (
        ingest.combine_batches(
            read_daily_batches(spark, landing_dir), str(folder)
        ).isEmpty()
        and not folder.exists()
    )
    for i, (day,) in enumerate(
        downloads.selectExpr("date(fetched_at)").distinct().collect()
    ):
        columns = downloads.columns[i:] + downloads.columns[:i]
        write_table(
            downloads.where(expr("date(fetched_at)") == day).select(columns),
            f"{landing_dir}/batch_date={day}",
        )
    expected = defined("stack_download_batches", awkward_dir)
    assert_same_rows(
        ingest.combine_batches(
            read_daily_batches(spark, landing_dir), str(folder)
        ).select(*expected),
        expected,
    )


def test_daily_batches_are_read_in_a_single_scan(spark, awkward_dir, tmp_path):
    downloads = read_table(spark, awkward_dir, "hourly_bars").selectExpr(
        "*", "int(bar_id % 30) AS day"
    )
    land_daily_batches(
        downloads.withColumn("fetched_at", expr("ts - day * INTERVAL 1 DAY")).limit(90),
        str(tmp_path),
    )
    batches = read_daily_batches(spark, str(tmp_path))
    assert len(list(tmp_path.glob("batch_date=*"))) > 40
    assert get_physical_plan(batches).count("ReadSchema") == 1
    assert batches.where("batch_date = date(fetched_at)").count() == 90


def test_weekly_merge_resumes_mid_week(spark, awkward_dir, defined, tmp_path):
    downloads = read_table(spark, awkward_dir, "hourly_bars")
    table = ingest.get_insert_only_table(spark, str(tmp_path))
    ingest.merge_weekly_batches(
        downloads.where("fetched_at < DATE '2025-05-13' AND series_id != 'FLAT'"), table
    )
    ingest.merge_weekly_batches(downloads, table)
    files_before = _read_files(tmp_path)
    ingest.merge_weekly_batches(downloads, table)
    assert _read_files(tmp_path) == files_before
    assert_same_rows(table.read(), defined("merge_new_downloads", awkward_dir))


def test_upsert_is_order_independent_and_idempotent(
    spark, awkward_dir, defined, tmp_path
):
    downloads = read_table(spark, awkward_dir, "hourly_bars")
    table = ingest.get_upsert_table(spark, str(tmp_path))
    for batch_id, predicate in enumerate(
        ["download_id >= 4", "download_id < 4", "download_id >= 2"]
    ):
        ingest.upsert_runs(downloads.where(predicate), table, str(batch_id))
    assert_same_rows(
        ingest.get_upsert_outcomes(table, inputs.REFRESH_START),
        defined("upsert_refetched_bars", awkward_dir),
    )


def test_file_audit_reports_rejected_lines_and_files(spark, awkward_dir, tmp_path):
    audit = enrich.audit_vendor_files(
        read_table(spark, awkward_dir, "bar_files"), str(tmp_path)
    )
    totals = (
        audit.selectExpr("sum(n_bad_time) AS bad_time", "sum(n_bad_price) AS bad_price")
        .first()
        .asDict()
    )
    assert _counts(spark, tmp_path / "dropped_lines", "reason") == totals
    assert _counts(spark, tmp_path / "refused_files", "reason") == {
        "empty": 2,
        "bad_header": 3,
    }


def test_loading_exports_quarantines_invalid_records(spark, awkward_dir, tmp_path):
    exploration.load_quote_export(
        read_table(spark, awkward_dir, "daily_quotes"), str(tmp_path / "daily")
    )
    exploration.load_panel_export(
        read_table(spark, awkward_dir, "monthly_prices"), str(tmp_path / "monthly")
    )
    assert _counts(spark, tmp_path / "daily/bad_dates", "series_id") == {
        "GOLD": 10,
        "UNDATED": 1,
    }
    assert _counts(spark, tmp_path / "monthly/bad_dates", "series_id") == {"GOLD": 10}
    malformed_cells = {"1 000,5", "1\N{NARROW NO-BREAK SPACE}000,5", "#N/A", "1,000,5"}
    assert (
        set(_counts(spark, tmp_path / "monthly/bad_cells", "cell")) == malformed_cells
    )


def test_daily_report_writes_all_tables(spark, awkward_dir, defined, tmp_path):
    events = read_table(spark, awkward_dir, "macro_events")
    daily_df = exploration.explore_quotes(
        inputs.load_quotes(spark, awkward_dir), events, str(tmp_path)
    )
    output_tables = {
        folder.name: spark.read.parquet(str(folder)) for folder in tmp_path.iterdir()
    }
    events_in_span = defined("events_in_span", awkward_dir)
    prices = defined("event_prices", awkward_dir)
    expected_events = events_in_span.merge(
        prices[["series_id", "macro_id", "price"]], how="left"
    )
    assert_same_rows(output_tables["events"].select(*expected_events), expected_events)
    assert_same_rows(output_tables["swings"], daily_df.where("is_swing"))
    assert_same_rows(
        output_tables["price_calendar"], defined("daily_price_calendar", awkward_dir)
    )
    assert_same_rows(
        output_tables["volume_vs_move"], defined("volume_vs_move", awkward_dir)
    )


def test_arima_study_writes_one_residual_per_training_observation(
    spark, enriched, tmp_path
):
    studies.forecast_arima_holdout(
        enriched, "close_price", Order(1, 0, 0), HOURS, 0.9, str(tmp_path)
    )
    train_sizes = dict(
        spark.read.parquet(str(tmp_path / "models"))
        .select("series_id", "n_obs")
        .collect()
    )
    assert _counts(spark, tmp_path / "residuals", "series_id") == train_sizes


def test_written_backtest_metrics_match_returned_rows(spark, enriched, tmp_path):
    def read_metrics(report):
        return spark.read.parquet(f"{tmp_path}/{report}/metrics").select(
            "series_id", "mse", "mae", "mape", "r2"
        )

    def score_by_series(df, score_fn):
        return [
            (series_id, *score_fn(group))
            for series_id, group in to_pandas(df).dropna().groupby("series_id")
        ]

    result = studies.report_close_holdout(
        enriched, "trees", inputs.HOURLY_HOLDOUT, f"{tmp_path}/holdout"
    )
    assert_rows(
        read_metrics("holdout"),
        score_by_series(
            result,
            lambda group: brute_force.regression_metrics(
                group.label.values, group.prediction
            ),
        ),
    )
    result = studies.report_close_folds(enriched, "trees", f"{tmp_path}/folds")
    assert_rows(
        read_metrics("folds"),
        score_by_series(
            result, lambda group: group[["mse", "mae", "mape", "r2"]].mean()
        ),
    )
    result = studies.report_rolling_origins(
        enriched, "close_price", Order(1, 0, 0), f"{tmp_path}/origins", horizon=5
    )
    assert_rows(
        read_metrics("origins"),
        score_by_series(
            result,
            lambda group: brute_force.regression_metrics(
                group.actual.values, group.forecast
            ),
        ),
    )


class _MeanForecaster:
    """A duck-typed forecaster that implements only the four interface methods."""

    def fit(self, bars):
        return bars.agg(avg("close_price")).first()[0]

    def save(self, model, folder):
        Path(folder).mkdir()
        Path(folder, "mean.json").write_text(json.dumps(model))

    def load(self, spark, folder):
        return json.loads(Path(folder, "mean.json").read_text())

    def predict(self, model, bars, horizon):
        return horizon.withColumn("forecast", lit(model))


def test_resumed_run_skips_completed_stages_and_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path
):
    interrupted = ForecastPipeline(
        spark,
        table_path(awkward_dir, "hourly_bars"),
        str(tmp_path / "broken"),
        inputs.AS_OF,
    )
    assert interrupted.run(until="ingest") == ["ingest"]
    partial_output_dir = Path(interrupted.folders["enrich"])
    partial_output_dir.mkdir()
    (partial_output_dir / "part-00000.parquet").write_text("cut short")
    with pytest.raises(FileNotFoundError, match="enrich"):
        interrupted.report()
    assert interrupted.run(until="train") == ["enrich", "train"]
    assert interrupted.run() == ["forecast"]
    assert interrupted.run() == []

    uninterrupted = replace(interrupted, output_folder=str(tmp_path / "unbroken"))
    uninterrupted.run()
    assert_same_rows(interrupted.report(), uninterrupted.report(), rtol=0, atol=0)
    assert replace(interrupted, value=2).run() == ["forecast"]


def test_restart_rejects_changed_ingest_settings(
    spark, awkward_dir, sample_dir, tmp_path
):
    pipeline = ForecastPipeline(
        spark, table_path(awkward_dir, "hourly_bars"), str(tmp_path), inputs.AS_OF
    )
    pipeline.run(until="ingest")
    other_path = table_path(sample_dir, "hourly_bars")
    for setting, value in {
        "end": datetime(2025, 7, 1),
        "lookback_days": 60,
        "downloads_path": other_path,
    }.items():
        with pytest.raises(
            ValueError, match="holds a run over the 730 days before 2025-06-19"
        ):
            replace(pipeline, **{setting: value}).run()
    assert pipeline.run(until="ingest") == []


def test_cli_accepts_batches_exports_and_instrument_files(
    spark, awkward_dir, enriched, defined, tmp_path
):
    land_daily_batches(
        read_table(spark, awkward_dir, "hourly_bars"), f"{tmp_path}/batches"
    )
    main(["stack", f"{tmp_path}/batches", f"{tmp_path}/history"])
    assert any((tmp_path / "history").glob("*.csv"))

    exports.write_daily_exports(
        read_table(spark, awkward_dir, "daily_quotes"), f"{tmp_path}/daily"
    )
    exports.write_monthly_exports(
        read_table(spark, awkward_dir, "monthly_prices"), f"{tmp_path}/monthly"
    )
    main(["import", f"{tmp_path}/daily", f"{tmp_path}/monthly", f"{tmp_path}/prices"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/prices"),
        defined("import_price_exports", awkward_dir),
    )
    main(
        [
            "explore",
            awkward_dir,
            f"{tmp_path}/report",
            "--daily-files",
            f"{tmp_path}/daily",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report/days"),
        defined("explore_daily_quotes", awkward_dir),
    )

    write_instrument_csv(
        enriched.where("series_id IN ('main', '')"), f"{tmp_path}/files"
    )
    main(
        [
            "forecast-files",
            f"{tmp_path}/files",
            f"{tmp_path}/models",
            f"{tmp_path}/forecast",
            "--value",
            "3",
        ]
    )
    assert _counts(spark, tmp_path / "forecast", "series_id") == {"main": 4}


def test_cli_runs_end_to_end_from_vendor_files_to_forecasts(
    spark, sample_dir, tmp_path
):
    landing_dir, enriched_csv, models_dir, output_dir = (
        str(tmp_path / name) for name in ("landing", "csv", "models", "output")
    )
    land_files(read_table(spark, sample_dir, "bar_files"), landing_dir)
    main(["enrich", landing_dir, enriched_csv])
    with pytest.raises(SystemExit):
        main(["forecast", enriched_csv, models_dir, output_dir])
    main(["train", enriched_csv, models_dir])
    main(
        [
            "forecast",
            enriched_csv,
            models_dir,
            output_dir,
            "--value",
            "2",
            "--unit",
            "d",
        ]
    )
    assert set(_counts(spark, Path(output_dir), "series_id").values()) == {49}


def test_follow_command_ingests_each_file_exactly_once(
    spark, awkward_dir, defined, tmp_path
):
    files = read_table(spark, awkward_dir, "bar_files")
    landing_dir = str(tmp_path / "landing")
    history = VendorFileHistory(spark, str(tmp_path / "history"))
    for predicate in (f"file_id > {FIRST_ID}", f"file_id = {FIRST_ID}", "false"):
        land_files(files.where(predicate), landing_dir)
        main(["follow", "vendor-files", landing_dir, history.folder])
    assert_same_rows(history.read(), defined("stream_vendor_files", awkward_dir))
    main(["audit", landing_dir, str(tmp_path / "audit")])
    dropped_lines = spark.read.parquet(str(tmp_path / "audit/dropped_lines"))
    assert_same_rows(history.rejects.read().where("line_no IS NOT NULL"), dropped_lines)
