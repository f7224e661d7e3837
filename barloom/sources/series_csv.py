"""Time series CSV files with a header row and the timestamp in the first column. Round trips are lossless."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from barloom.columns import BAR_VALUES, INDICATORS, KEYS, ColumnNames
from barloom.functions.parsing import parse_utc_timestamp_micros
from barloom.operators.cleaning import coerce_numeric
from barloom.operators.ordering import sort_by_time
from barloom.operators.reshape import evaluate_once
from barloom.sources.folders import get_overwrite_writer
from barloom.sources.named_files import series_id_from_file_name, write_instrument_files

_CSV_OPTIONS = {"header": True, "escape": '"'}
_LOSSLESS_CSV_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted keys may contain line breaks, so files are not splittable. Cap the file size to keep each read task small.
_ROWS_PER_FILE = 1_000_000
_ENRICHED_VALUE_COLS = (*BAR_VALUES, *INDICATORS)
# Header names for _ENRICHED_VALUE_COLS in per-instrument files.
_CSV_HEADER = "Close,High,Low,Open,Volume,EMA20,RSI14,ATR14,MACD,MACD_Signal,MACD_Hist"


def write_series(
    df: DataFrame,
    folder: str,
    clustered: bool = False,
    keys: ColumnNames = KEYS,
    ts: str = "ts",
) -> None:
    """Overwrite ``folder`` with CSV files in which each series is sorted by time.

    Set ``clustered`` to skip a shuffle if each series is already in a single partition, e.g. after a per-series window.
    """
    sorted_df = (
        df.sortWithinPartitions(*keys, ts) if clustered else sort_by_time(df, keys, ts)
    )
    output_df = sorted_df.select(ts, *(col for col in df.columns if col != ts))
    get_overwrite_writer(output_df, folder).options(
        **_CSV_OPTIONS, **_LOSSLESS_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(folder)


def read_series_csv(
    spark: SparkSession, path: str, schema: StructType | str, keys: ColumnNames = KEYS
) -> DataFrame:
    """Read CSV files with an explicit schema, failing if a header or value does not match it."""
    df = spark.read.csv(
        path,
        schema=schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    # CSV does not distinguish empty strings from nulls. Keys are never null, so restore them to empty strings.
    return df.fillna("", subset=[key for key in keys if key in df.columns])


def write_instrument_csv(
    bars: DataFrame,
    folder: str,
    cols: ColumnNames = _ENRICHED_VALUE_COLS,
    clustered: bool = False,
) -> None:
    """Overwrite one CSV file per instrument, named after it, with a timestamp and ``cols`` as external tools expect.

    Timestamps have a +00:00 offset, and fractional seconds only if needed. See ``write_instrument_files`` for
    ``clustered``.
    """
    header_map = dict(zip(_ENRICHED_VALUE_COLS, _CSV_HEADER.split(",")))
    header = ["Datetime", *(header_map.get(col, col) for col in cols)]
    output_cols = [concat(F.col("ts").cast("string"), lit("+00:00")), *map(F.col, cols)]
    write_instrument_files(bars, folder, header, output_cols, "ts", clustered)


def read_instrument_csv(
    spark: SparkSession,
    path: str,
    cols: ColumnNames = _ENRICHED_VALUE_COLS,
    numbered: bool = False,
) -> DataFrame:
    """Read per-instrument CSV files from external tools: a header row, then a timestamp and ``cols`` by position.

    If ``numbered`` is set, add a ``record`` sort key that orders rows by file path and position within the file.
    """
    raw_df = spark.read.csv(
        path,
        schema=", ".join(f"`{col}` string" for col in ("ts", *cols)),
        recursiveFileLookup=True,
    )
    row_position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    # The finiteness check references each value twice, so cast in a separate projection to parse it only once.
    numeric_cols = [raw_df[col].try_cast("double").alias(col) for col in cols]
    records_df = raw_df.select(
        series_id_from_file_name(),
        "ts",
        *numeric_cols,
        *([row_position.alias("record")] if numbered else []),
    )
    parsed_df = records_df.withColumn(
        "ts", evaluate_once(parse_utc_timestamp_micros(F.col("ts")))
    )
    return coerce_numeric(parsed_df.dropna(subset=["ts"]), cols)
