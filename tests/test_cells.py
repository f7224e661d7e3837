"""Test windows and as-of joins on series split across partitions against whole-series reference implementations."""

from datetime import timedelta
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import avg, lag, lead

from barloom.functions.windows import ordered_window
from barloom.operators.as_of import as_of_join
from barloom.operators.cells import apply_rolling_in_cells
from barloom.operators.misprints import flag_bad_prices
from tests.support import (
    assert_same_rows,
    collect_column,
    iter_series,
    hour,
    make_hourly_df,
    assert_scalable,
    to_pandas,
)

FEED_SCHEMA = "series_id string, ts timestamp_ntz, id long, x double"
ORDER_COLS = ("ts", "id")


def _make_feed_rows(seed: int, n_rows: int, series_ids: list) -> list[tuple]:
    rng = np.random.default_rng(seed)
    timestamps = [None, *map(hour, range(40))]
    values = [None, 1.0, 2.0, 3.0]
    return [
        (rng.choice(series_ids), rng.choice(timestamps), row_id, rng.choice(values))
        for row_id in range(n_rows)
    ]


def _expected_asof_match(
    row: tuple, right: list[tuple], max_age: timedelta | None, same_instant: bool
) -> tuple:
    series_id, ts, *_ = row
    candidates = [
        candidate[1:]
        for candidate in right
        if series_id and ts and candidate[0] == series_id and candidate[1]
    ]
    eligible = [
        candidate
        for candidate in candidates
        if candidate[0] < ts or same_instant and candidate[0] == ts
    ]
    return max(
        (
            candidate
            for candidate in eligible
            if max_age is None or ts - candidate[0] <= max_age
        ),
        default=(None,) * 3,
    )


@pytest.mark.parametrize("reach", [2, 45])
def test_rolling_windows_span_multiple_cells(scattered, reach):
    rng = np.random.default_rng(reach)
    df = make_hourly_df(
        scattered,
        long=rng.normal(size=200),
        short=[1, None, 3],
        single=[4],
        other=rng.normal(size=9),
    )

    def build_columns(window):
        mean = avg("x").over(window.rowsBetween(-reach, reach))
        return {
            "mean": mean,
            "back": lag("x", reach).over(window),
            "ahead": lead("x", reach).over(window),
        }

    assert_same_rows(
        assert_scalable(apply_rolling_in_cells(df, build_columns, reach)),
        df.withColumns(build_columns(ordered_window())),
    )


def test_flags_bad_prices_but_not_trends_or_level_shifts(scattered):
    # Synthetic prices with injected outliers.
    trend = 10 * 1.02 ** np.arange(200)
    trend[[0, 70, 71, 199]] *= 10
    trend[120] /= 10
    prices = {
        "trend": trend,
        "jump": [5] * 8 + [50] * 8,
        "pair": [3, 30],
        "single": [7],
    }
    prices |= {"junk": [2, 0, -2, nan, inf, None, 2], "zeros": [0, 0]}
    rows_by_series = dict(
        iter_series(
            to_pandas(flag_bad_prices(make_hourly_df(scattered, **prices), "x"))
        )
    )
    flagged_idx = {
        series_id: np.flatnonzero(rows.is_misprint).tolist()
        for (series_id,), rows in rows_by_series.items()
    }
    assert flagged_idx == {
        "trend": [0, 70, 71, 120, 199],
        "jump": [],
        "pair": [1],
        "single": [],
        "junk": [1, 2, 3, 4, 5],
        "zeros": [0, 1],
    }
    assert rows_by_series["zeros",].local_median.isna().all()


@pytest.mark.parametrize(
    ("max_age", "same_instant"), [(None, True), (timedelta(hours=2), False)]
)
def test_as_of_join_matches_brute_force_search(scattered, max_age, same_instant):
    left = _make_feed_rows(1, 400, ["hot"] * 12 + ["quiet", "unquoted", None])
    left, right = left + left[:5], _make_feed_rows(
        2, 40, ["hot", "quiet", "unasked", None]
    )
    dfs = (scattered.createDataFrame(rows, FEED_SCHEMA) for rows in (left, right))
    joined = assert_scalable(
        as_of_join(*dfs, order=ORDER_COLS, max_age=max_age, same_instant=same_instant)
    )
    assert joined.columns == [
        "series_id",
        "ts",
        "id",
        "x",
        "matched_ts",
        "matched_id",
        "matched_x",
    ]
    expected = [
        row + _expected_asof_match(row, right, max_age, same_instant)
        for row in sorted(left, key=lambda row: row[2])
    ]
    assert [tuple(row) for row in joined.orderBy("id").collect()] == expected


def test_rows_with_same_key_and_timestamp_are_distributed_across_cells(scattered):
    left = scattered.createDataFrame(
        [("hot", hour(1), row_id, 0.0) for row_id in range(700)], FEED_SCHEMA
    )
    joined = as_of_join(
        left,
        scattered.createDataFrame([("hot", hour(0), 0, 5.0)], FEED_SCHEMA),
        order=ORDER_COLS,
    )
    assert to_pandas(joined).matched_x.tolist() == [5.0] * 700
    assert (
        to_pandas(scattered.read.parquet(*joined.inputFiles()))["_cell"]
        .value_counts()
        .max()
        < 200
    )


def test_strict_as_of_self_join_matches_previous_row(scattered):
    df = make_hourly_df(scattered, a=[1, 2, 3], b=[4])
    assert collect_column(as_of_join(df, df, same_instant=False), "matched_x") == [
        None,
        1,
        2,
        None,
    ]


def test_rejects_invalid_arguments(spark):
    df = make_hourly_df(spark, one=[1])
    with pytest.raises(ValueError, match="another prefix"):
        as_of_join(df, df, prefix="")
    with pytest.raises(ValueError, match="at least one row"):
        flag_bad_prices(df, "x", reach=0)
    with pytest.raises(ValueError, match="above one"):
        flag_bad_prices(df, "x", max_ratio=1)
