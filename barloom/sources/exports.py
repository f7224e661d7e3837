"""Read, write and parse formatted text exports of daily quotes and multi-currency monthly prices."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, row_number, trim

from barloom.columns import ColumnNames
from barloom.functions.parsing import decimal_comma_number, month_day_year
from barloom.functions.windows import ordered_window
from barloom.operators import cleaning
from barloom.operators.reshape import evaluate_once, melt
from barloom.sources.named_files import series_id_from_file_name, write_instrument_files

CURRENCIES = ("USD", "EUR", "JPY", "CNY", "RUB")
QUOTE_PRICES = ("price", "open_price", "high_price", "low_price")

# Map the CSV headers of each export format to the column names in its export table.
_QUOTE_HEADER_MAP = {
    "Date": "quote_date",
    "Price": "price",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Vol.": "vol",
    "Change %": "change_pct",
}
_PANEL_HEADER_MAP = {"Date": "price_date"} | {
    currency: currency.lower() for currency in CURRENCIES
}


def write_daily_exports(export_df: DataFrame, folder: str) -> None:
    """Write exported daily quotes as one CSV file per instrument, leaving the values unchanged."""
    write_instrument_files(
        export_df,
        folder,
        list(_QUOTE_HEADER_MAP),
        [*map(col, _QUOTE_HEADER_MAP.values())],
        "quote_id",
    )


def write_monthly_exports(export_df: DataFrame, folder: str) -> None:
    """Write exported monthly prices as one CSV file per instrument, leaving the values unchanged."""
    write_instrument_files(
        export_df,
        folder,
        list(_PANEL_HEADER_MAP),
        [*map(col, _PANEL_HEADER_MAP.values())],
        "entry_id",
    )


def _read_export_files(
    spark: SparkSession, path: str, row_id_col: str, header_map: dict[str, str]
) -> DataFrame:
    """Read the CSV files under ``path``, adding a 1-based row number per file. All files must have the same header."""
    csv_options = {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "enforceSchema": False,
        "recursiveFileLookup": True,
    }
    try:
        raw_df = spark.read.csv(path, **csv_options)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # There are no files to infer the schema from, so supply it explicitly.
        raw_df = spark.read.csv(
            path,
            schema=", ".join(f"`{header}` string" for header in header_map),
            **csv_options,
        )
    renamed_cols = [
        col(f"`{header}`").alias(name) for header, name in header_map.items()
    ]
    # multiLine makes files non-splittable, so these IDs follow the row order within each file.
    records_df = raw_df.select(
        monotonically_increasing_id().alias(row_id_col),
        series_id_from_file_name(),
        *renamed_cols,
    )
    return records_df.withColumn(
        row_id_col, row_number().over(ordered_window(ts=row_id_col)).cast("long")
    )


def read_daily_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV exports, one per instrument and named after it, and apply ``parse_daily_quotes`` with ``record_no``."""
    export_df = _read_export_files(spark, path, "quote_id", _QUOTE_HEADER_MAP)
    return parse_daily_quotes(export_df, numbered=True)


def read_currency_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV exports, one per instrument and named after it, and apply ``parse_currency_panel`` with ``record_no``."""
    export_df = _read_export_files(spark, path, "entry_id", _PANEL_HEADER_MAP)
    return parse_currency_panel(export_df, numbered=True)


def unpivot_price_history(quotes: DataFrame, panel: DataFrame) -> DataFrame:
    """Union daily quotes and the currency panel in long format, one row per value; ``measure`` is its CSV header."""
    measure_cols = {
        header: "volume" if name == "vol" else name
        for header, name in list(_QUOTE_HEADER_MAP.items())[1:]
    }
    daily_df = melt(
        quotes,
        ["series_id", "quote_date", "record_no", "volume_filled"],
        measure_cols,
        "measure",
        "value",
    )
    return (
        daily_df.filter("value IS NOT NULL")
        .selectExpr(
            "series_id",
            "'daily' AS frequency",
            "quote_date AS price_date",
            "measure",
            "value",
            "record_no",
            "volume_filled AND measure = 'Vol.' AS is_filled",
        )
        .union(
            panel.selectExpr(
                "series_id",
                "'monthly'",
                "price_date",
                "currency",
                "price",
                "record_no",
                "false",
            )
        )
    )


def _dedupe_by_date(df: DataFrame, date_col: str, row_id_col: str) -> DataFrame:
    valid_df = df.withColumn(date_col, evaluate_once(col(date_col))).dropna(
        subset=[date_col]
    )
    return cleaning.dedupe_keep_first(
        valid_df, row_id_col, keys=("series_id", date_col)
    )


def parse_daily_quotes(export_df: DataFrame, numbered: bool = False) -> DataFrame:
    """Parse quotes, keep the first row per series and valid date, and impute missing volumes with the series mean.

    If ``numbered`` is set, include the source row ID as ``record_no``. The monthly price parsers do the same.
    """
    parsed_df = (
        export_df.withColumnRenamed("vol", "volume")
        .transform(
            cleaning.clean_quote_columns, "quote_date", QUOTE_PRICES, ["change_pct"]
        )
        .transform(cleaning.expand_volume_units)
    )
    quotes = cleaning.impute_mean(
        _dedupe_by_date(parsed_df, "quote_date", "quote_id"), "volume", ts="quote_date"
    )
    columns = [
        "series_id",
        "quote_date",
        *QUOTE_PRICES,
        "volume",
        "volume_filled",
        "change_pct",
    ]
    return quotes.selectExpr(*columns, *(["quote_id AS record_no"] if numbered else []))


def parse_monthly_prices(
    export_df: DataFrame, currencies: ColumnNames = CURRENCIES, numbered: bool = False
) -> DataFrame:
    """Parse monthly prices into one column per currency, keeping the first row per series and valid date."""
    price_cols = [col(currency.lower()).alias(currency) for currency in currencies]
    prices_df = export_df.select(
        "entry_id",
        "series_id",
        month_day_year(col("price_date")).alias("price_date"),
        *price_cols,
    )
    deduped_df = _dedupe_by_date(
        cleaning.clean_locale_numbers(prices_df, currencies), "price_date", "entry_id"
    )
    return deduped_df.selectExpr(
        "series_id",
        "price_date",
        *currencies,
        *(["entry_id AS record_no"] if numbered else []),
    )


def parse_currency_panel(
    export_df: DataFrame, currencies: ColumnNames = CURRENCIES, numbered: bool = False
) -> DataFrame:
    """Unpivot ``parse_monthly_prices`` output to one row per series, ``currency`` and date, dropping null prices."""
    wide_df = parse_monthly_prices(export_df, currencies, numbered)
    passthrough_cols = ["record_no"] if numbered else []
    long_df = melt(
        wide_df,
        ["series_id", "price_date", *passthrough_cols],
        dict(zip(currencies, currencies)),
        "currency",
        "price",
    )
    return long_df.filter("price IS NOT NULL").select(
        "series_id", "currency", "price_date", "price", *passthrough_cols
    )


def find_invalid_date_rows(export_df: DataFrame, date_col: str) -> DataFrame:
    """Return the export rows that the parsers drop because of an invalid date."""
    return export_df.filter(month_day_year(col(date_col)).isNull())


def find_unparseable_cells(
    export_df: DataFrame, currencies: ColumnNames = CURRENCIES
) -> DataFrame:
    """Return the non-blank price cells of a monthly export that cannot be parsed as numbers."""
    currency_cols = {currency: currency.lower() for currency in currencies}
    long_df = melt(
        export_df,
        ["entry_id", "series_id", "price_date"],
        currency_cols,
        "currency",
        "cell",
    )
    return long_df.filter(
        (trim("cell") != "") & decimal_comma_number(col("cell")).isNull()
    )
