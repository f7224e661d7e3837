"""Fixtures for the corpus operator tests."""

import re

import pytest

from tests.support import get_physical_plan


@pytest.fixture
def without_python(spark, monkeypatch):
    """Fail the test if any DataFrame it writes, checkpoints or collects would run Python on the executors."""
    df_class = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df):
            assert not re.findall("Python|Pandas|InArrow", get_physical_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_check(df_class.write.fget))
    )
    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(df_class, name, with_plan_check(getattr(df_class, name)))
