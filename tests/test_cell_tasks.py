"""Test that the partition count for rolling windows scales with the row count."""

from pyspark.sql.functions import lag

from barloom.operators import cells
from tests.support import collect_column, get_physical_plan, make_hourly_df


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(cells, "_TASK_ROWS", 10, raising=False)
    result = cells.apply_rolling_in_cells(
        make_hourly_df(spark, a=range(170)),
        lambda window: {"before": lag("x").over(window)},
        1,
    )
    assert ", 17), REPARTITION_BY_NUM" in get_physical_plan(result)
    assert collect_column(result, "before") == [None, *range(169)]
