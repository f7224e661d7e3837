"""Strict parsers for the text formats in market data exports. Malformed values become null.

A plain cast is too permissive here: it accepts ``1d`` and ``Infinity`` as numbers and ``2024`` as a timestamp.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring,
    translate,
    trim,
    when,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"
_SCIENTIFIC = _DECIMAL + r"(?:[eE][+-]?[0-9]+)?"
_YEAR = r"(?!0000)[0-9]{4}"
_MONTH_DAY_YEAR = r"([0-9]{1,2})/([0-9]{1,2})/(" + _YEAR + ")"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP = _YEAR + r"-[0-9]{2}-[0-9]{2} " + _HOUR_MINUTE + r":[0-5][0-9]"
_UTC_OFFSET = r"(?:[+-]" + _HOUR_MINUTE + ")?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _full_match_or_empty(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, otherwise an empty string, which ``try_cast`` maps to null."""
    return regexp_extract(text, rf"\A{pattern}\z", 0)


def parse_scientific_number(text: Column) -> Column:
    """Parse a number in decimal or scientific notation, such as ``41.25`` or ``4.125e+1``."""
    return _full_match_or_empty(trim(text), _SCIENTIFIC).try_cast("double")


def grouped_number(text: Column) -> Column:
    """Parse a number with comma thousands separators, such as ``1,482.60``."""
    return _full_match_or_empty(translate(trim(text), ",", ""), _DECIMAL).try_cast(
        "double"
    )


def percent_number(text: Column) -> Column:
    """Parse a percentage without rescaling it: ``-0.42%`` becomes -0.42."""
    return _full_match_or_empty(translate(trim(text), "%", ""), _DECIMAL).try_cast(
        "double"
    )


def decimal_comma_number(text: Column) -> Column:
    """Parse a number with a decimal comma and no-break spaces as thousands separators."""
    return _full_match_or_empty(
        translate(trim(text), "," + NO_BREAK_SPACE, "."), _DECIMAL
    ).try_cast("double")


def suffixed_number(text: Column) -> Column:
    """Parse ``2,400``, ``48.20K`` or ``1.35M``. The suffix is rewritten as an exponent to avoid rounding error."""
    number_text = _full_match_or_empty(
        translate(trim(text), ",", ""), _DECIMAL + "[KM]?"
    )
    return replace(
        replace(number_text, lit("K"), lit("e3")), lit("M"), lit("e6")
    ).try_cast("double")


def month_day_year(text: Column) -> Column:
    """Parse a valid month/day/year date, such as ``3/9/2024`` or ``03/09/2024``."""
    return regexp_replace(
        _full_match_or_empty(trim(text), _MONTH_DAY_YEAR), _MONTH_DAY_YEAR, "$3-$1-$2"
    ).try_cast("date")


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp and convert it to UTC using its optional ``+HH:MM`` offset."""
    text = trim(text)
    local_ts = substring(text, 1, 19).try_cast("timestamp_ntz")
    minutes = substring(text, 21, 2).try_cast("int") * 60 + substring(
        text, 24, 2
    ).try_cast("int")
    sign = substring(text, 20, 1)
    offset = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    return when(
        _is_full_match(text, _TIMESTAMP + _UTC_OFFSET),
        local_ts - expr("INTERVAL 1 MINUTE") * offset,
    )


def parse_utc_timestamp_micros(text: Column) -> Column:
    """Parse a timestamp like ``parse_utc_timestamp``, allowing up to six fractional-second digits."""
    fraction_pattern = r"(?<=:[0-5][0-9]:[0-5][0-9])\.([0-9]{1,6})"
    micros = rpad(regexp_extract(text, fraction_pattern, 1), 6, "0").cast("int")
    ts_with_micros = (
        parse_utc_timestamp(regexp_replace(text, fraction_pattern, ""))
        + expr("INTERVAL 1 MICROSECOND") * micros
    )
    return when(text.contains("."), ts_with_micros).otherwise(parse_utc_timestamp(text))


def normalize_label(text: Column) -> Column:
    """Trim and lowercase a manually entered label, returning null if it is blank."""
    text = trim(text)
    # The first ``lower`` call in a JVM takes seconds to load Unicode tables, which ASCII text does not need.
    ascii_lower = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) > length(text), lower(text)).when(
        text != "", ascii_lower
    )
