"""Schemas and readers for the input tables. Each table is stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from barloom.columns import BAR_VALUES, double_fields_ddl

SCHEMAS = {
    "instruments": "series_id string, metal string, venue string, title string, proxy_id string, notes string",
    "trade_ticks": (
        "tick_id long, series_id string, ts timestamp_ntz, price double, quantity long, received_at timestamp_ntz"
    ),
    "hourly_bars": (
        f"bar_id long, series_id string, ts timestamp_ntz, {double_fields_ddl(BAR_VALUES)},"
        " download_id long, fetched_at timestamp_ntz"
    ),
    "bar_files": "file_id long, file_name string, landed_at timestamp_ntz, body string",
    "daily_quotes": (
        "quote_id long, series_id string, quote_date string, price string, open_price string, high_price string,"
        " low_price string, vol string, change_pct string"
    ),
    "monthly_prices": (
        "entry_id long, series_id string, price_date string, usd string, eur string, jpy string, cny string, rub string"
    ),
    "macro_events": "macro_id long, event_date date, event_label string",
    "forecast_requests": (
        "request_id long, series_id string, horizon_value int, horizon_unit string, requested_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, skipping schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
