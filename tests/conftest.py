"""Fixtures shared by all tests."""

import os
from functools import partial

import pytest

from matinee import limits
from matinee.session import build_session
from matinee.sources.tables import create_local_table
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms2g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_tables():
    """Return the input table directory for the smallest scale factor."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_tables():
    """Return a directory of input tables with enough rows to evaluate model quality."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Write synthetic input tables of edge-case rows and return their directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["tiny_tables", "odd_tables"])
def data_dir(request):
    """Run a test against both the regular and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema string."""
    return partial(create_local_table, spark)


@pytest.fixture
def set_limits(spark):
    """Yield a function that lowers the size limits for one test, so small inputs trigger the large-data plans."""

    def apply_limits(
        group_rows: int = 3, broadcast_bytes: int = 100, local_bytes: int = 2**28
    ):
        spark.conf.set(limits.MAX_LOCAL_BYTES, local_bytes)
        spark.conf.set(limits.MAX_GROUP_ROWS, group_rows)
        spark.conf.set(limits.MAX_BROADCAST_BYTES, broadcast_bytes)

    yield apply_limits
    spark.conf.unset(limits.MAX_LOCAL_BYTES)
    spark.conf.unset(limits.MAX_GROUP_ROWS)
    spark.conf.unset(limits.MAX_BROADCAST_BYTES)


@pytest.fixture(params=["plain", "large"])
def either_plan(request, set_limits):
    """Run a test with both the default and the large-data query plans."""
    if request.param == "large":
        set_limits()
