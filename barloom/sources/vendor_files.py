"""Parse vendor CSV files of hourly bars. A three-line header identifies the instrument, and columns are positional::

    Price,Close,High,Low,Open,Volume
    Ticker,AG-ABC,AG-ABC,AG-ABC,AG-ABC,AG-ABC
    Datetime,,,,,
    2025-03-04 09:00:00+00:00,41.25,41.31,41.18,41.2,870

The input is a DataFrame with ``file_id`` and ``body`` columns. Malformed lines and files never raise an error.
When files overlap, the lowest id takes precedence. Files without an id in their name rank last, ordered by
``file_path``.
"""

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    format_string,
    get,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    trim,
    when,
    xxhash64,
)

from barloom.columns import BAR_KEYS, BAR_VALUES, PRICES
from barloom.functions.numeric import all_not_null
from barloom.functions.parsing import parse_scientific_number, parse_utc_timestamp
from barloom.operators.cleaning import coerce_numeric
from barloom.operators.reshape import evaluate_once, ensure_min_partitions
from barloom.sources.folders import qualified_uri
from barloom.sources.named_files import add_named_files, percent_decode

_FILE_KEYS = ("file_path", "file_id")
_HEADER_LINES = 3
_LINE_END_PATTERN = r"\r?\n|\r\z"
_TICKER_LINE_PATTERN = r"\A *Ticker *,([^,]*)"
_FILE_ID_PATTERN = r"\Afile_id=(-?[0-9]+)\.csv\z"
_SCHEME_AND_HOST_PATTERN = r"\A[^/]*:(//[^/]*)?"


def land_files(files_df: DataFrame, folder: str) -> None:
    """Write each ``body`` to the landing folder as ``file_id=<id>.csv``, skipping files that have already landed."""
    # Spark skips zero-byte files, so write an empty body as a single newline.
    body = coalesce(nullif("body", lit("")), lit("\n"))
    named_df = files_df.select(
        format_string("file_id=%d", "file_id").alias("name"), body.alias("text")
    )
    add_named_files(named_df, folder, ".csv")


def _assign_file_ids(raw_df: DataFrame, folder: str) -> DataFrame:
    root = unquote(urlsplit(qualified_uri(raw_df.sparkSession, folder)).path).rstrip(
        "/"
    )
    path = substr(
        percent_decode(
            regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
        ),
        lit(len(root) + 2),
    )
    parsed_id = regexp_extract("_metadata.file_name", _FILE_ID_PATTERN, 1).try_cast(
        "long"
    )
    return raw_df.select(
        coalesce(parsed_id, xxhash64(path)).alias("file_id"),
        when(parsed_id.isNull(), path).alias("file_path"),
        nullif("value", lit("\n")).alias("body"),
    )


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively. Files with no id in their name get a ``file_path`` and its hash as ``file_id``."""
    return _assign_file_ids(
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True), folder
    )


def read_landed_files_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Streaming version of ``read_landed_files`` that reads each new file once."""
    # Override maxFileAge: by default, new files with a modification time more than a week old are ignored.
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", "36500d"
    )
    return _assign_file_ids(
        reader.text(folder, wholetext=True, recursiveFileLookup=True), folder
    )


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse and validate each file, returning a row for every non-blank line after the header.

    ``status`` is the file-level result: "ok", "empty" or "bad_header". ``outcome`` is the line-level result: "kept",
    "bad_time" or "bad_price". Each file also gets a row with a null outcome, so files with no data lines still appear.
    """
    ticker = trim(regexp_extract(get("lines", 1), _TICKER_LINE_PATTERN, 1))
    status = "CASE WHEN is_empty THEN 'empty' WHEN series_id IS NULL THEN 'bad_header' ELSE 'ok' END AS status"
    path = (
        F.col("file_path")
        if "file_path" in files_df.columns
        else lit(None).cast("string")
    )
    lines_df = (
        ensure_min_partitions(
            files_df.select("file_id", path.alias("file_path"), "body")
        )
        .select(
            *_FILE_KEYS,
            expr("coalesce(body, '') = '' AS is_empty"),
            split("body", _LINE_END_PATTERN).alias("lines"),
        )
        .withColumn("series_id", nullif(ticker, lit("")))
        .selectExpr(
            *_FILE_KEYS,
            status,
            "series_id",
            "posexplode(IF(series_id IS NULL, array(''), lines)) AS (at, line)",
        )
        .filter(f"at = 0 OR (at >= {_HEADER_LINES} AND line != '')")
        .withColumns({"line_no": F.col("at") + 1, "fields": split("line", ",")})
    )
    values = {
        col: parse_scientific_number(get("fields", index))
        for index, col in enumerate(BAR_VALUES, start=1)
    }
    typed_df = coerce_numeric(
        lines_df.withColumns({"ts": parse_utc_timestamp(get("fields", 0)), **values})
    )
    outcome = (
        when(isnull("ts"), "bad_time")
        .when(~all_not_null(PRICES), "bad_price")
        .otherwise("kept")
    )
    return typed_df.withColumn(
        "outcome", evaluate_once(when(F.col("at") > 0, outcome))
    ).drop("at", "fields")


def get_valid_bars(lines_df: DataFrame) -> DataFrame:
    """Return lines with a valid timestamp and all four prices as typed bars, without deduplicating."""
    return lines_df.filter("outcome = 'kept'").select(
        *_FILE_KEYS, "line_no", "series_id", "ts", *BAR_VALUES
    )


def first_good_lines(bars: DataFrame) -> DataFrame:
    """Deduplicate ``get_valid_bars`` output by series and timestamp, preferring the first file, then the first line."""
    first_line = F.min(struct(*_FILE_KEYS, "line_no", *BAR_VALUES)).alias("line")
    return bars.groupBy(*BAR_KEYS).agg(first_line).select(*BAR_KEYS, "line.*")


def rejects(lines_df: DataFrame) -> DataFrame:
    """Return rejected lines and files with their ``reason``. ``line_no`` is null for a rejected file."""
    return lines_df.filter("status != 'ok' OR outcome != 'kept'").selectExpr(
        "file_id",
        "IF(status = 'ok', line_no, NULL) AS line_no",
        "coalesce(outcome, status) AS reason",
        "IF(status = 'ok', line, NULL) AS line",
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Summarize each file's status, line counts by outcome, and the time range of its valid lines."""
    valid_ts = "IF(outcome = 'kept', ts, NULL)"
    agg_exprs = [
        "count(outcome) AS n_lines",
        "count_if(outcome = 'bad_time') AS n_bad_time",
        "count_if(outcome = 'bad_price') AS n_bad_price",
        "count_if(outcome = 'kept') AS n_kept",
        "count_if(outcome = 'kept' AND volume IS NULL) AS n_no_volume",
        f"count_if(outcome = 'kept') - count(DISTINCT {valid_ts}) AS n_repeated",
        f"min({valid_ts}) AS first_ts",
        f"max({valid_ts}) AS last_ts",
    ]
    return lines_df.groupBy("file_id", "status", "series_id").agg(*map(expr, agg_exprs))


def read_vendor_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid bars from all vendor files under ``folder``."""
    return get_valid_bars(parse_lines(read_landed_files(spark, folder)))
