"""Test shuffle counts and shuffled columns for incrementally updated indicators."""

import re

from barloom.sources.tables import read_table
from barloom.streaming.indicators import EnrichedHistory
from tests.support import get_physical_plan


def test_update_shuffles_bars_twice_without_indicator_columns(
    spark, awkward_dir, tmp_path, monkeypatch
):
    raw_bars = read_table(spark, awkward_dir, "hourly_bars")
    plans = []
    original_write = type(raw_bars).write.fget
    monkeypatch.setattr(
        type(raw_bars),
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    EnrichedHistory(spark, str(tmp_path)).apply(raw_bars, "first")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plans[0])
    assert len(shuffle_inputs) == 2
    assert not any("ema20" in columns for columns in shuffle_inputs)


def test_reading_updated_bars_prunes_columns_before_shuffle(
    spark, awkward_dir, tmp_path
):
    raw_bars = read_table(spark, awkward_dir, "hourly_bars")
    history = EnrichedHistory(spark, str(tmp_path))
    history.apply(raw_bars.filter("bar_id % 2 = 0"), "first")
    history.apply(raw_bars.filter("bar_id % 2 = 1"), "late")
    plan = get_physical_plan(
        history.read().select("series_id", "ts", "close_price", "ema20")
    )
    (shuffle_input,) = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert re.findall(r"(\w+)#", shuffle_input) == [
        "series_id",
        "ts",
        "close_price",
        "ema20",
        "version",
    ]
