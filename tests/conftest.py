"""Shared fixtures for the Spark session and test data directories."""

import os
from functools import cache
from pathlib import Path

import duckdb
import pytest

from barloom.plans.catalog import get_all_plans
from barloom.plans.definitions import build_sql_definition
from barloom.session import CHECKPOINT_DIR_KEY, build_session
from barloom.sources.tables import SCHEMAS, table_path
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_scalable, side_by_side, to_pandas


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "2g",
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # Keep batches and partitions small so that even test data crosses their boundaries.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark):
    """Return a session that splits even a small table across many partitions and small Arrow batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 11)
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing a realistic sample of all input tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write small edge-case input tables and return their directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def selected_plans(request) -> list[str]:
    """Return the plan names that the module's selected tests reference via a ``name`` parameter or ``plans`` mark."""
    names = []
    for test in request.session.items:
        if test.module is request.module:
            names += [name for mark in test.iter_markers("plans") for name in mark.args]
            names += (
                [test.callspec.params["name"]] if "name" in test.fixturenames else []
            )
    return list(dict.fromkeys(names))


@pytest.fixture(scope="module")
def checked_plan(spark):
    """Yield a plan runner that calls ``assert_scalable`` on every DataFrame returned, written or checkpointed."""
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(lambda df: write(assert_scalable(df)))
        )
        patch.setattr(
            df_class, "checkpoint", lambda df: checkpoint(assert_scalable(df))
        )
        yield lambda name, input_dir: assert_scalable(
            get_all_plans()[name](spark, input_dir)
        )


@pytest.fixture(scope="module")
def result_of(checked_plan, data_dir, selected_plans):
    """Yield a lookup for the result of running each of the ``selected_plans`` on ``data_dir``."""
    with side_by_side(
        lambda name: to_pandas(checked_plan(name, data_dir)), selected_plans
    ) as result:
        yield result


@pytest.fixture(scope="session")
def defined():
    """Return a cached function that runs a SQL definition on a data directory in DuckDB."""

    @cache
    def run_sql_definition(name: str, input_dir: str):
        with duckdb.connect() as conn:
            for table in SCHEMAS:
                conn.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM '{table_path(input_dir, table)}'"
                )
            return to_pandas(conn.sql(build_sql_definition(name)).to_arrow_table())

    return run_sql_definition
