"""Shared fixtures: a session-scoped SparkSession and the sample data directories."""

import os
from collections.abc import Iterator

import duckdb
import pytest
from pyspark.sql import SparkSession

from riskframe.operators.skew import MIN_SLICE_ROWS_SETTING
from riskframe.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import connect, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tiny_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    return connect(data_dir)


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the per-task row threshold so that small tables exercise the code paths for large or skewed data."""
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "40"}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def any_slices(request: pytest.FixtureRequest) -> None:
    """Run a test with and without ``small_slices``."""
    if request.param == "sliced":
        request.getfixturevalue("small_slices")
