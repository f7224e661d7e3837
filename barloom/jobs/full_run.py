"""A resumable end-to-end pipeline from raw downloads to forecasts."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from barloom.columns import BAR_SCHEMA, ENRICHED_SCHEMA, double_fields_ddl
from barloom.forecasters.base import DEFAULT_MODEL_NAME, model_folder
from barloom.functions.times import to_naive_utc
from barloom.jobs.forecasting import FORECAST_VALUES, forecast_close, train_close_models
from barloom.operators.cleaning import drop_incomplete, first_arrivals
from barloom.operators.horizons import duration_hours
from barloom.operators.indicators import add_indicators
from barloom.sources.downloads import LOOKBACK_DAYS, read_bar_batches
from barloom.sources.folders import (
    is_complete,
    qualified_uri,
    read_text_file,
    require_complete,
    write_text_file,
    write_table,
)

STAGES = ("ingest", "enrich", "train", "forecast")

_SOURCE_MARKER_FILE = "_run_source.txt"
_SCHEMAS = {
    "ingest": f"{BAR_SCHEMA}, n_versions long",
    "enrich": ENRICHED_SCHEMA,
    "forecast": f"series_id string, step_no int, ts timestamp_ntz, {double_fields_ddl(FORECAST_VALUES)}",
}


@dataclass(frozen=True)
class ForecastPipeline:
    """Ingests the downloads before ``end``, enriches them, trains the models and forecasts ``value`` units ahead.

    Each stage reads only upstream outputs in ``output_folder``. A restart skips completed stages. It fails if their
    output came from a different input path or period, so a run over newer downloads needs a new output folder.
    """

    spark: SparkSession
    downloads_path: str
    output_folder: str
    end: datetime
    model_name: str = DEFAULT_MODEL_NAME
    value: int = 24
    unit: str = "h"
    lookback_days: int = LOOKBACK_DAYS

    @property
    def folders(self) -> dict[str, str]:
        """The output folder of each stage."""
        hours = duration_hours(self.value, self.unit)
        return {
            "ingest": f"{self.output_folder}/ingested",
            "enrich": f"{self.output_folder}/enriched",
            "train": model_folder(self._models_dir, self.model_name),
            "forecast": f"{self.output_folder}/forecasts/{self.model_name}-{hours}h",
        }

    def run(self, until: str = "forecast") -> list[str]:
        """Run from the first incomplete stage up to and including ``until``; return the stages that ran."""
        stage_runners: dict[str, Callable[[], object]] = {
            "ingest": self._ingest,
            "enrich": self._enrich,
            "train": self._train,
            "forecast": self._forecast,
        }
        if is_complete(self.spark, self.folders["ingest"]):
            self._require_same_source()
        executed_stages = []
        for stage in STAGES[: STAGES.index(until) + 1]:
            if executed_stages or not is_complete(self.spark, self.folders[stage]):
                stage_runners[stage]()
                executed_stages.append(stage)
        return executed_stages

    def report(self) -> DataFrame:
        """Return the row count per stage, last enriched bar and final forecast for each ingested series."""
        aggregations = {
            "ingest": ["sum(n_versions) AS n_downloaded", "count(*) AS n_ingested"],
            "enrich": [
                "count(*) AS n_enriched",
                "count_if(volume IS NOT NULL AND macd_hist IS NOT NULL) AS n_history",
                "max(ts) AS last_ts",
                "max_by(close_price, ts) AS last_close",
                "max_by(rsi14, ts) AS last_rsi14",
            ],
            "forecast": [
                "count(*) AS n_forecast",
                "max_by(close_forecast, step_no) AS final_forecast",
            ],
        }
        ingested, enriched, forecasts = (
            self.output(stage).groupBy("series_id").agg(*map(expr, exprs))
            for stage, exprs in aggregations.items()
        )
        count_cols = [
            "n_downloaded",
            "n_ingested",
            "n_enriched",
            "n_history",
            "n_forecast",
        ]
        return (
            ingested.join(enriched, "series_id", "left")
            .join(forecasts, "series_id", "left")
            .fillna(0, subset=count_cols)
            .select(
                "series_id",
                *count_cols,
                "last_ts",
                "last_close",
                "last_rsi14",
                "final_forecast",
            )
        )

    def output(self, stage: str) -> DataFrame:
        """Read the output table of the "ingest", "enrich" or "forecast" stage."""
        require_complete(
            self.spark, self.folders[stage], f"result of the stage {stage}"
        )
        return self.spark.read.schema(_SCHEMAS[stage]).parquet(self.folders[stage])

    @property
    def _models_dir(self) -> str:
        return f"{self.output_folder}/models"

    @property
    def _source(self) -> str:
        path = qualified_uri(self.spark, self.downloads_path)
        return (
            f"the {self.lookback_days} days before {to_naive_utc(self.end)} of {path}"
        )

    def _require_same_source(self) -> None:
        stored_source = read_text_file(
            self.spark, f"{self.output_folder}/{_SOURCE_MARKER_FILE}"
        )
        if stored_source != self._source:
            message = f"{self.output_folder} holds a run over {stored_source or 'unknown downloads'}"
            raise ValueError(f"{message}; choose another folder for {self._source}")

    def _ingest(self) -> None:
        write_text_file(
            self.spark, f"{self.output_folder}/{_SOURCE_MARKER_FILE}", self._source
        )
        downloads = read_bar_batches(
            self.spark, self.downloads_path, self.end, self.lookback_days
        )
        write_table(
            first_arrivals(downloads, n_versions=count("*")).drop("bar_id"),
            self.folders["ingest"],
        )

    def _enrich(self) -> None:
        bars = drop_incomplete(self.output("ingest").drop("n_versions"))
        write_table(add_indicators(bars), self.folders["enrich"])

    def _train(self) -> None:
        train_close_models(self.output("enrich"), self._models_dir, self.model_name)

    def _forecast(self) -> None:
        forecasts = forecast_close(
            self.output("enrich"),
            self._models_dir,
            self.model_name,
            self.value,
            self.unit,
        )
        write_table(forecasts, self.folders["forecast"])
