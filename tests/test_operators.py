"""Tests for operators on worked examples, covering options and key columns that the plans do not use."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from barloom.functions.distributions import (
    chi_squared_sf,
    normal_cdf,
    student_t_two_sided_p_value,
)
from barloom.functions.times import add_hours, timestamp
from barloom.operators import (
    autocorrelation,
    changes,
    cleaning,
    grids,
    horizons,
    lags,
    ordering,
    outliers,
    regression,
)
from barloom.operators.profiles import season_profile
from barloom.operators.reshape import salted_join
from barloom.operators.slices import filter_time_range, slice_time_ranges
from barloom.operators.splits import split_by_fraction, time_series_folds
from barloom.operators.stationarity import adf_test
from tests import brute_force
from tests.support import assert_same_rows, collect_column, hour, make_hourly_df

VALUES = [10, 11, 13, 12, 12, 15]


def test_coerce_numeric_nulls_malformed_and_non_finite_values(spark):
    rows = [(1, "1.5", 2.0), (2, "oops", nan), (3, "Infinity", -inf)]
    raw_df = spark.createDataFrame(rows, "id int, a string, b double")
    assert sorted(cleaning.coerce_numeric(raw_df, ["a", "b"]).collect()) == [
        (1, 1.5, 2),
        (2, None, None),
        (3, None, None),
    ]


def test_dedupe_keeps_entire_row_from_earliest_batch(spark):
    first_df = make_hourly_df(spark, a=[None, 2])
    second_df = make_hourly_df(spark, a=[7, 8, 9]).select("x", "ts", "series_id")
    deduped_df = cleaning.dedupe_keep_first(
        cleaning.union_batches([first_df, second_df]), "batch_no"
    )
    assert [row.x for row in ordering.sort_by_time(deduped_df).collect()] == [
        None,
        2,
        9,
    ]


def test_head_tail_and_last_observation_per_series(spark):
    df = make_hourly_df(spark, a=[1, 2, None], b=[4])
    assert collect_column(ordering.head_per_series(df, 2), "x") == [1, 2, 4]
    assert collect_column(ordering.tail_per_series(df, 2), "x") == [2, None, 4]
    assert collect_column(ordering.last_observation(df), "x") == [None, 4]


def test_integrate_inverts_difference_with_custom_column_names(spark):
    column_args = {"keys": ["market"], "ts": "at"}
    diff_df = changes.difference(
        make_hourly_df(spark, a=VALUES, b=[10, 4]).toDF("market", "at", "x"),
        {"dx": "x"},
        **column_args,
    )
    assert collect_column(diff_df, "dx", "market", "at") == [
        None,
        1,
        2,
        -1,
        0,
        3,
        None,
        -6,
    ]
    integrated_df = changes.integrate(
        diff_df.dropna().withColumn("first", lit(10)),
        "dx",
        "first",
        "level",
        **column_args,
    )
    assert integrated_df.filter("level != x").isEmpty()


@pytest.mark.parametrize(
    "align, first_row", [("past_center", 3), ("center", 2), ("trailing", 4)]
)
def test_moving_average_alignments(spark, align, first_row):
    smoothed_df = changes.moving_average(
        make_hourly_df(spark, a=VALUES), "x", 5, align
    ).select("ts", "smoothed")
    assert sorted(smoothed_df.collect()) == [
        (hour(first_row), 11.6),
        (hour(first_row + 1), 12.6),
    ]


@pytest.mark.parametrize("backfill, leading", [(False, None), (True, 10)])
def test_interpolation_is_time_weighted(spark, backfill, leading):
    df = make_hourly_df(spark, a=[None, 10, None, 0, 0, 50, None]).filter(
        "x IS DISTINCT FROM 0"
    )
    assert collect_column(grids.interpolate_time(df, "x", backfill), "x") == [
        leading,
        10,
        20,
        50,
        50,
    ]


def test_resample_fills_multi_year_gap_with_hourly_rows(spark):
    sparse_df = make_hourly_df(spark, a=[0, 20_000]).withColumn(
        "ts", add_hours(timestamp(hour(0)), col("x").cast("int"))
    )
    grid_df = grids.resample_to_grid(sparse_df, ["x"])
    assert grid_df.selectExpr("count(*)", "count(DISTINCT ts)", "count(x)").first() == (
        20_001,
        20_001,
        2,
    )


def test_iqr_fences_and_outlier_repair(spark):
    df = make_hourly_df(spark, a=[1, 2, 3, 10])
    assert outliers.iqr_fences(df, "x").collect() == [("a", 1.75, 4.75, -2.75, 9.25)]
    assert collect_column(outliers.repair_outliers(df, "x"), "repaired_x") == [
        1,
        2,
        3,
        3,
    ]


@pytest.mark.parametrize(
    "inclusive, kept",
    [
        ("neither", [13]),
        ("left", [11, 13]),
        ("right", [13, 12]),
        ("both", [11, 13, 12]),
    ],
)
def test_time_range_bounds(spark, inclusive, kept):
    assert (
        collect_column(
            filter_time_range(
                make_hourly_df(spark, a=VALUES), hour(1), hour(3), inclusive
            ),
            "x",
        )
        == kept
    )


def test_time_range_bound_with_offset_is_converted_to_utc(spark):
    assert collect_column(
        filter_time_range(
            make_hourly_df(spark, a=VALUES), end="2024-01-01T04:00:00+02:00"
        ),
        "x",
    ) == [10, 11]


def test_overlapping_slices_each_include_shared_rows(spark):
    sliced_df = slice_time_ranges(
        make_hourly_df(spark, a=[1, 2, 3]), [(None, hour(2)), (hour(0), None)]
    )
    assert sorted(sliced_df.select("slice_no", "x").collect()) == [
        (0, 1),
        (0, 2),
        (1, 2),
        (1, 3),
    ]


def test_season_profile_assigns_december_to_winter(spark):
    df = make_hourly_df(spark, a=range(1, 13)).withColumn(
        "ts", expr("make_date(2024, int(x), 1)")
    )
    means = {row.season: row.mean_value for row in season_profile(df, "x").collect()}
    assert means == {"Winter": 5, "Spring": 4, "Summer": 7, "Fall": 10}


def test_lag_matrix(spark):
    examples_df = lags.lag_matrix(make_hourly_df(spark, a=VALUES, short=[1, 2]), "x", 2)
    assert collect_column(examples_df, "features") == [
        [10, 11, 1],
        [11, 13, 1],
        [13, 12, 1],
        [12, 12, 1],
    ]
    assert collect_column(examples_df, "label") == VALUES[2:]


def test_spark_and_numpy_feature_layouts_match(spark):
    design = lags.LagDesign("x", 2, ("y", "z"), ("z",))
    x = np.array(VALUES)
    examples_df = lags.lag_matrix_multi(
        make_hourly_df(spark, a=x).selectExpr("*", "-x AS y", "x * x AS z"), design
    )
    numpy_features = design.features(design.matrix({"x": x, "y": -x, "z": x * x}))
    assert collect_column(examples_df, "features") == [
        [*row, 1] for row in numpy_features
    ]


def test_split_by_fraction_avoids_float_rounding_error(spark):
    assert (
        split_by_fraction(make_hourly_df(spark, a=range(100)), 0.29)
        .filter("role = 'train'")
        .count()
        == 29
    )


def test_one_day_horizon_includes_both_endpoints(spark):
    assert collect_column(
        horizons.forecast_horizon(make_hourly_df(spark, a=[1]), 1, "d"), "ts"
    ) == list(map(hour, range(1, 26)))


@pytest.mark.parametrize("value, unit", [(1, "m"), (-1, "h"), (731, "d")])
def test_rejects_invalid_durations(value, unit):
    with pytest.raises(ValueError, match="must be"):
        horizons.duration_hours(value, unit)


def test_salted_join_matches_plain_join(spark):
    skewed_df = make_hourly_df(spark, hot=range(200), other=[1])
    lookup_df = spark.createDataFrame([("hot", 5)], "series_id string, y int")
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["series_id"], "ts", "left"),
        skewed_df.join(lookup_df, "series_id", "left"),
    )


def test_acf_pacf_and_ljung_box_match_worked_example(spark):
    df = make_hourly_df(spark, a=VALUES, flat=[3] * 6)
    assert collect_column(
        autocorrelation.acf(df, ["x"], 2), "acf", "lag_no"
    ) == pytest.approx([0.065543, -0.149813], 1e-5)
    assert collect_column(autocorrelation.pacf(df, {"x": 2}), "pacf", "lag_no")[
        1
    ] == pytest.approx(-0.154774, 1e-5)
    (result,) = autocorrelation.ljung_box(df, ["x"], 2).filter("lag_no = 2").collect()
    assert (result.q_stat, result.p_value) == pytest.approx((0.310567, 0.856172), 1e-5)


def test_ttest_and_durbin_watson_match_worked_example(spark):
    df = make_hourly_df(spark, a=np.diff(VALUES))
    assert regression.ttest_mean(df, "x").first().t_stat == pytest.approx(2**0.5)
    assert regression.ttest_mean(df, "x", mu=1).first().p_value == 1
    assert regression.durbin_watson(df, "x").first().durbin_watson == pytest.approx(
        4 / 3
    )


def test_ols_fit_requires_non_constant_regressor(spark):
    points_df = make_hourly_df(spark, a=VALUES, flat=[896.1] * 70).selectExpr(
        "*", "2 * x - 3 AS y"
    )
    varying_fit, constant_fit = sorted(
        regression.ols_fit(points_df, "y", "x").collect()
    )
    assert varying_fit[1:] == pytest.approx((6, -3, 2))
    assert constant_fit[1:] == (70, None, None)


def test_adf_with_fixed_lag(spark):
    walk = np.cumsum(np.random.default_rng(3).normal(size=80))
    diffs = np.diff(walk)
    coefficients, std_errors, _ = brute_force.ols(
        np.column_stack([walk[1:-1], diffs[:-1], np.ones(78)]), diffs[1:]
    )
    df = make_hourly_df(spark, a=walk, ramp=np.arange(40) / 10, short=walk[:29])
    walk_row, ramp_row = sorted(
        adf_test(df, ["x"], max_lag=1, choose_lag=False).collect()
    )
    assert (walk_row.used_lag, walk_row.n_obs, walk_row.tau) == pytest.approx(
        (1, 78, coefficients[0] / std_errors[0])
    )
    assert ramp_row[2:] == (None, None, None, None)


def test_tail_probabilities_match_published_tables(spark):
    tail_probs = [
        normal_cdf(lit(-1.644854)),
        student_t_two_sided_p_value(lit(-2.228139), lit(10)),
        chi_squared_sf(lit(31.410433), lit(20)),
        student_t_two_sided_p_value(lit(nan), lit(10)),
    ]
    assert tuple(spark.range(1).select(tail_probs).first()) == pytest.approx(
        (0.05, 0.05, 0.05, None), abs=1e-7
    )
