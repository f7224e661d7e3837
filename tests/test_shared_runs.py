"""Tests for computing split sums for all lags of a calendar column in one pass."""

import numpy as np
import pytest

from barloom.forecasters.close import build_close_design
from barloom.models import boosting
from barloom.operators.lags import Examples, LagDesign


def _calendar_examples() -> Examples:
    rng = np.random.default_rng(4)
    days = np.delete(np.arange(2400), [100, 700, 701]) // 20
    weekday_flags = [days % 7 == day for day in range(5)]
    columns = (
        rng.normal(size=len(days)) + weekday_flags[2] + np.roll(weekday_flags[4], 3),
        days // 30,
        *weekday_flags,
    )
    calendar_features = "month", *(f"day_{day}" for day in range(5))
    return Examples(
        LagDesign("x", 12, calendar_features, calendar_features),
        np.column_stack(columns),
    )


def _stale_price_examples() -> Examples:
    rng = np.random.default_rng(5)
    design = build_close_design(25, for_trees=True)
    matrix = (
        rng.integers(3, size=(60, len(design.columns))).repeat(40, axis=0).astype(float)
    )
    matrix[:, 0] = matrix[:, 1] - matrix[:, 3] + rng.normal(size=len(matrix))
    return Examples(design, matrix)


def test_lags_of_slowly_changing_columns_share_runs_and_sum_exactly():
    columns, labels = _calendar_examples().by_column(0, 2000)
    splits = boosting._SplitCandidates(columns, 32)
    row_indices = np.flatnonzero(labels > 0)
    weights = np.rint(2**36 * labels[row_indices]) - 2**35
    expected = [
        weights[columns[i][row_indices] <= threshold].sum()
        for i, threshold in zip(splits.feature, splits.threshold)
    ]
    assert splits.left_sums(row_indices, weights).tolist() == expected
    assert not any(map(len, splits._runs))


@pytest.mark.parametrize("make", [_calendar_examples, _stale_price_examples])
def test_trees_match_fit_on_standalone_columns(make):
    examples = make()
    model = boosting.BoostingConfig(max_trees=20)
    (columns, labels), validation = examples.by_column(0, 2000), examples.by_column(
        2000, len(examples)
    )
    standalone_columns = [columns[i] for i in range(len(columns))]
    assert (
        model.fit((columns, labels), validation).to_row()
        == model.fit((standalone_columns, labels), validation).to_row()
    )
