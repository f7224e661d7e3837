"""Test that the instrument CSV reader parses each numeric value only once."""

import re

from barloom.sources.series_csv import read_instrument_csv
from tests.support import collect_column, get_physical_plan


def test_each_number_is_parsed_once(spark, tmp_path):
    # Synthetic CSV with deliberately invalid prices.
    lines = [
        f"2024-01-01 0{hour}:00:00+00:00,{raw_price}"
        for hour, raw_price in enumerate(["1.5", "Infinity", "NaN", "n/a", ""])
    ]
    (tmp_path / "A+B.csv").write_text("\n".join(["Datetime,Close", *lines]))
    bars = read_instrument_csv(spark, str(tmp_path), ["close_price"])
    assert len(re.findall(r"try_cast\(close_price", get_physical_plan(bars))) == 1
    assert collect_column(bars, "close_price") == [1.5, None, None, None, None]
    assert set(collect_column(bars, "series_id")) == {"A+B"}
