"""Shared fixtures: a session-scoped SparkSession and the test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from linkpace.session import build_session, overridden
from tests.awkward_data import write_edge_case_dataset
from tests.support import LARGE_SCALE_CONF

# Test inputs are tiny, so startup and query planning dominate the runtime.
_FAST_STARTUP_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xms1500m -Xmn512m -XX:MetaspaceSize=512m"
        " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "2",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoint_dir = str(tmp_path_factory.mktemp("shared"))
    session = build_session(
        local_cores=8,
        settings={**_FAST_STARTUP_CONF, "spark.checkpoint.dir": checkpoint_dir},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data set {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with overridden(spark, LARGE_SCALE_CONF):
        yield
