"""Tests for deduplicating instrument file lines by timestamp."""

import re

from barloom.operators.cleaning import dedupe_keep_first
from barloom.sources.series_csv import read_instrument_csv
from tests.support import get_physical_plan, hour


def test_dedupe_keeps_entire_first_line_and_shuffles_file_path_once(spark, tmp_path):
    # Synthetic input files.
    lines = [
        "Datetime,x,y",
        "2024-01-01 00:00:00,5,",
        "2024-01-01 01:00:00,3,4",
        "2024-01-01 00:00:00,1,2",
    ]
    for name in ("A.B", "C%2FD"):
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
    bars_df = dedupe_keep_first(
        read_instrument_csv(spark, str(tmp_path), ["x", "y"], numbered=True), "record"
    )

    (n_shuffled_columns,) = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", get_physical_plan(bars_df)
    )
    assert int(n_shuffled_columns) == len(["series_id", "ts", "row", "order"])
    assert bars_df.columns == ["series_id", "ts", "x", "y", "record"]
    expected = [
        (name, *bar)
        for name in ("A.B", "C/D")
        for bar in [(hour(0), 5, None), (hour(1), 3, 4)]
    ]
    assert sorted(bars_df.drop("record").collect()) == expected
