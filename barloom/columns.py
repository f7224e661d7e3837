"""Column names shared by the whole library."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column

ColumnNames = Sequence[str]

KEYS = ("series_id",)
PANEL_KEYS = ("series_id", "currency")
BAR_KEYS = ("series_id", "ts")

PRICES = ("close_price", "high_price", "low_price", "open_price")
BAR_VALUES = (*PRICES, "volume")
INDICATORS = ("ema20", "rsi14", "atr14", "macd", "macd_signal", "macd_hist")


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def double_fields_ddl(names: ColumnNames) -> str:
    """Build a DDL schema string that declares each column as a double."""
    return ", ".join(f"`{name}` double" for name in names)


BAR_SCHEMA = f"ts timestamp_ntz, series_id string, {double_fields_ddl(BAR_VALUES)}"
ENRICHED_SCHEMA = f"{BAR_SCHEMA}, {double_fields_ddl(INDICATORS)}"
