"""Command-line interface. Run ``python -m barloom <command> --help`` for details on each job."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barloom.forecasters.base import DEFAULT_MODEL_NAME
from barloom.jobs import (
    enrich,
    exploration,
    forecasting,
    ingest,
    proxy_markets,
    trade_feed,
    upkeep,
)
from barloom.jobs.full_run import ForecastPipeline
from barloom.jobs.refresh import refresh_files
from barloom.operators.charts import chart_summary
from barloom.operators.horizons import UNIT_HOURS
from barloom.plans.catalog import get_all_plans
from barloom.session import build_session
from barloom.sources.downloads import LOOKBACK_DAYS, read_daily_batches
from barloom.sources.exports import read_daily_quotes, parse_daily_quotes
from barloom.sources.folders import write_table
from barloom.sources.series_store import read_published
from barloom.sources.tables import SCHEMAS, read_table
from barloom.sources.vendor_files import read_landed_files, read_landed_files_stream
from barloom.streaming.bars import BarHistory, VendorFileHistory
from barloom.streaming.indicators import EnrichedHistory
from barloom.streaming.runner import start_stream, read_parquet_stream
from barloom.streaming.ticks import LatestPrices, TickBars

# Maps each live table kind to its class and source table.
_LIVE_TABLES = {
    "bars": (BarHistory, "hourly_bars"),
    "indicators": (EnrichedHistory, "hourly_bars"),
    "vendor-files": (VendorFileHistory, "bar_files"),
    "tick-bars": (TickBars, "trade_ticks"),
    "latest-prices": (LatestPrices, "trade_ticks"),
}

_ARGUMENTS = {
    "plan": {
        "choices": list(get_all_plans()),
        "metavar": "plan",
        "help": "a name from `barloom plans`",
    },
    "data_dir": {"help": "folder of input tables"},
    "downloads": {"help": "Parquet table of downloaded hourly bars"},
    "batches": {
        "help": "folder with a Parquet table of downloads for each day, named batch_date=<day>"
    },
    "daily_files": {
        "help": "folder of daily CSV exports, each named after its instrument"
    },
    "monthly_files": {
        "help": "folder of monthly CSV exports, each named after its instrument"
    },
    "bar_files": {
        "help": "folder of CSV files of plain bars, each named after its instrument"
    },
    "instrument_files": {
        "help": "enriched CSV file named after its instrument, or a folder of them"
    },
    "trades": {"help": "Parquet table of trades"},
    "instruments": {"help": "Parquet table of instruments"},
    "requests": {"help": "Parquet table of forecast requests"},
    "vendor_files": {"help": "folder of vendor CSV files"},
    "enriched": {"help": "folder of enriched bars, CSV or Parquet"},
    "models": {"help": "folder that holds one subfolder per model name"},
    "new_name": {"help": "name under which the updated models are saved"},
    "kind": {"choices": list(_LIVE_TABLES), "help": "what to keep current"},
    "inbox": {
        "help": "folder in which Parquet files of the feed, or vendor files, arrive"
    },
    "table": {"help": "folder of the stored table"},
    "output": {"help": "folder for the result"},
    "--daily-files": {
        "help": "take the quotes from these CSV exports instead of the data folder"
    },
    "--end": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "end of the period in UTC, such as 2025-06-19",
    },
    "--lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "length of the period (default: %(default)s)",
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "default": 1000,
        "help": "(default: %(default)s)",
    },
    "--buckets": {
        "type": int,
        "help": "number of files (default: the session's shuffle partitions)",
    },
    "--metals": {"nargs": "+", "help": "names of metals (default: all on offer)"},
    "--days": {
        "type": int,
        "default": 7,
        "help": "how many days to forecast (default: %(default)s)",
    },
    "--shared-name": {
        "default": forecasting.SHARED_MODEL_NAME,
        "help": "model name (default: %(default)s)",
    },
    "--combined-name": {
        "default": forecasting.COMBINED_MODEL_NAME,
        "help": "model name (default: %(default)s)",
    },
    "--name": {
        "default": DEFAULT_MODEL_NAME,
        "help": "model name (default: %(default)s)",
    },
    "--stale-after": {
        "type": int,
        "default": upkeep.STALENESS_THRESHOLD_BARS,
        "help": "unseen bars (default: %(default)s)",
    },
    "--value": {
        "type": int,
        "default": 24,
        "help": "how many units to forecast (default: %(default)s)",
    },
    "--unit": {
        "choices": list(UNIT_HOURS),
        "default": "h",
        "help": "hours or days (default: %(default)s)",
    },
}


def _read_table(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined analysis and write its result as Parquet."""
    return write_table(get_all_plans()[args.plan](spark, args.data_dir), args.output)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Combine overlapping downloads into one CSV history per instrument."""
    return ingest.ingest_downloads(
        spark, args.downloads, args.output, args.end, args.lookback_days
    )


def _combine_batches(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Combine daily batches into one CSV history, resolving duplicates in favour of the earliest batch."""
    return ingest.combine_batches(read_daily_batches(spark, args.batches), args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite each instrument's bar file and enriched file with data from the lookback window."""
    downloads = _read_table(spark, "hourly_bars", args.downloads)
    return refresh_files(
        downloads, args.bar_files, args.instrument_files, args.end, args.lookback_days
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Import daily and monthly CSV exports into one typed, long-format price table."""
    return exploration.import_exports(
        spark, args.daily_files, args.monthly_files, args.output
    )


def _enrich(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean vendor files, add the technical indicators and write CSV."""
    return enrich.enrich_vendor_folder(spark, args.vendor_files, args.output)


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit every vendor file and report the lines rejected during cleaning."""
    return enrich.audit_vendor_files(
        read_landed_files(spark, args.vendor_files), args.output
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write an exploratory report on daily quotes: price swings, macro events, calendar effects and volume."""
    if args.daily_files:
        quotes = read_daily_quotes(spark, args.daily_files)
    else:
        quotes = parse_daily_quotes(read_table(spark, args.data_dir, "daily_quotes"))
    return exploration.explore_quotes(
        quotes, read_table(spark, args.data_dir, "macro_events"), args.output
    )


def _merge_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Insert new bars into a stored history in weekly batches."""
    table = ingest.get_insert_only_table(spark, args.table)
    ingest.merge_weekly_batches(
        _read_table(spark, "hourly_bars", args.downloads), table
    )
    return table.read()


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the cleaned history, bucketed by instrument and sorted by time, replacing the previous version."""
    return ingest.publish_history(
        _read_table(spark, "hourly_bars", args.downloads), args.table, args.buckets
    )


def _upsert_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert newer downloads into a published history."""
    return ingest.upsert_history(
        _read_table(spark, "hourly_bars", args.downloads), args.table
    )


def _write_chart_data(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write price chart data for every instrument in a published history."""
    return write_table(chart_summary(read_published(spark, args.table)), args.output)


def _screen_trade_sizes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quarantine trades whose size is outside their instrument's IQR bounds."""
    return trade_feed.screen_trade_sizes(
        _read_table(spark, "trade_ticks", args.trades), args.output
    )


def _impute_trade_sizes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Interpolate trade sizes that are missing or outside their instrument's IQR bounds."""
    return trade_feed.impute_trade_sizes(
        _read_table(spark, "trade_ticks", args.trades), args.output
    )


def _screen_prices(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quarantine trades whose price is an outlier relative to neighbouring trades."""
    return trade_feed.screen_prices(
        _read_table(spark, "trade_ticks", args.trades), args.output
    )


def _analyze_proxies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """As-of join trades to their proxy market, then test for cointegration and lead-lag effects."""
    ticks = _read_table(spark, "trade_ticks", args.trades)
    instruments = _read_table(spark, "instruments", args.instruments)
    return proxy_markets.analyze_proxy_markets(ticks, instruments, args.output)


def _update_live_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a live table with the files that have arrived since the last run."""
    table_cls, source_name = _LIVE_TABLES[args.kind]
    if source_name == "bar_files":
        stream = read_landed_files_stream(spark, args.inbox, args.files_per_batch)
    else:
        stream = read_parquet_stream(
            spark, args.inbox, SCHEMAS[source_name], args.files_per_batch
        )
    table = table_cls(spark, args.table)
    start_stream(stream, table, args.every).awaitTermination()
    return table.read()


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save the high, low, volume and close models for every instrument."""
    return forecasting.train_close_models(
        forecasting.read_enriched(spark, args.enriched), args.models, args.name
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain stale models, fit models for new instruments and save the full set under a new name."""
    job_args = args.models, args.new_name, args.name, args.stale_after
    return upkeep.retrain_stale_models(
        forecasting.read_enriched(spark, args.enriched), *job_args
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast every instrument with saved models and write the result as Parquet."""
    enriched = forecasting.read_enriched(spark, args.enriched)
    return write_table(
        forecasting.forecast_close(
            enriched, args.models, args.name, args.value, args.unit
        ),
        args.output,
    )


def _train_shared(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save one close model shared by all instruments."""
    enriched = forecasting.read_enriched(spark, args.enriched)
    return forecasting.train_shared_model(enriched, args.models, args.shared_name)


def _explain_shared(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the feature importances of the saved shared model."""
    enriched = forecasting.read_enriched(spark, args.enriched)
    return write_table(
        upkeep.compute_shared_feature_importance(
            enriched, args.models, args.shared_name
        ),
        args.output,
    )


def _forecast_shared(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast every instrument with the saved shared model, including new ones and those with short histories."""
    job_args = args.models, args.output, args.shared_name, args.value, args.unit
    return forecasting.forecast_shared_close(
        forecasting.read_enriched(spark, args.enriched), *job_args
    )


def _train_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the shared model and models for each instrument with enough history, and save them together."""
    return forecasting.train_for_all(
        forecasting.read_enriched(spark, args.enriched), args.models, args.combined_name
    )


def _forecast_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast each instrument with data using its own models, falling back to the shared model, then a naive one."""
    job_args = args.models, args.output, args.combined_name, args.value, args.unit
    return forecasting.forecast_all(
        forecasting.read_enriched(spark, args.enriched), *job_args
    )


def _forecast_metals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast daily metal prices with saved models."""
    tables = forecasting.read_enriched(spark, args.enriched), _read_table(
        spark, "instruments", args.instruments
    )
    return forecasting.forecast_metals(
        *tables, args.models, args.output, args.metals, args.days, args.name
    )


def _forecast_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train on per-instrument enriched CSV files, save the models and write their forecasts as Parquet."""
    job_args = args.models, args.name, args.value, args.unit
    return write_table(
        forecasting.forecast_instrument_files(spark, args.instrument_files, *job_args),
        args.output,
    )


def _serve_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Serve a table of forecast requests with saved models."""
    requests = _read_table(spark, "forecast_requests", args.requests)
    enriched = forecasting.read_enriched(spark, args.enriched)
    return forecasting.serve_requests(
        requests, enriched, args.models, args.output, args.name
    )


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest, enrich, train and forecast in one resumable pipeline."""
    pipeline = ForecastPipeline(
        spark,
        args.downloads,
        args.output,
        args.end,
        args.name,
        args.value,
        args.unit,
        args.lookback_days,
    )
    print("Stages run:", ", ".join(pipeline.run()) or "none, all were finished")
    return pipeline.report()


_COMMANDS = {
    "plan": (_run_plan, ["plan", "data_dir", "output"]),
    "ingest": (_ingest, ["downloads", "output", "--end", "--lookback-days"]),
    "stack": (_combine_batches, ["batches", "output"]),
    "refresh": (
        _refresh,
        ["downloads", "bar_files", "instrument_files", "--end", "--lookback-days"],
    ),
    "import": (_import, ["daily_files", "monthly_files", "output"]),
    "enrich": (_enrich, ["vendor_files", "output"]),
    "audit": (_audit, ["vendor_files", "output"]),
    "explore": (_explore, ["data_dir", "output", "--daily-files"]),
    "merge": (_merge_history, ["downloads", "table"]),
    "publish": (_publish, ["downloads", "table", "--buckets"]),
    "revise": (_upsert_history, ["downloads", "table"]),
    "chart": (_write_chart_data, ["table", "output"]),
    "screen": (_screen_trade_sizes, ["trades", "output"]),
    "repair": (_impute_trade_sizes, ["trades", "output"]),
    "screen-prices": (_screen_prices, ["trades", "output"]),
    "proxies": (_analyze_proxies, ["trades", "instruments", "output"]),
    "follow": (
        _update_live_table,
        ["kind", "inbox", "table", "--every", "--files-per-batch"],
    ),
    "train": (_train, ["enriched", "models", "--name"]),
    "retrain": (
        _retrain,
        ["enriched", "models", "new_name", "--name", "--stale-after"],
    ),
    "forecast": (
        _forecast,
        ["enriched", "models", "output", "--name", "--value", "--unit"],
    ),
    "train-shared": (_train_shared, ["enriched", "models", "--shared-name"]),
    "explain-shared": (
        _explain_shared,
        ["enriched", "models", "output", "--shared-name"],
    ),
    "forecast-shared": (
        _forecast_shared,
        ["enriched", "models", "output", "--shared-name", "--value", "--unit"],
    ),
    "train-all": (_train_all, ["enriched", "models", "--combined-name"]),
    "forecast-all": (
        _forecast_all,
        ["enriched", "models", "output", "--combined-name", "--value", "--unit"],
    ),
    "metals": (
        _forecast_metals,
        ["enriched", "instruments", "models", "output", "--metals", "--days", "--name"],
    ),
    "forecast-files": (
        _forecast_files,
        ["instrument_files", "models", "output", "--name", "--value", "--unit"],
    ),
    "answer": (_serve_requests, ["requests", "enriched", "models", "output", "--name"]),
    "run": (
        _run_pipeline,
        [
            "downloads",
            "output",
            "--end",
            "--lookback-days",
            "--name",
            "--value",
            "--unit",
        ],
    ),
}


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barloom", description="Analyse and forecast price series on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("plans", help="List the ready-made analyses.")
    for name, (job, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "plans":
        for name, plan in get_all_plans().items():
            print(f"{name:32}{_get_doc_summary(plan)}")
        return
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args).show(10)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"barloom: {error}\n")
