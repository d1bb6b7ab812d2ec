"""Shared fixtures for the Spark session and test input folders."""

import os
from pathlib import Path

import pytest

from larder.plans.lake import Lake
from larder.runtime import session
from tests import messy, shop

pytest.register_assert_rewrite("tests.comparing")

TEST_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    # Tests run thousands of tiny queries once each, so full JIT optimization is not worth the cost.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    with session("larder tests", TEST_SPARK_CONF | dir_conf) as spark:
        yield spark


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the root folder of the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return shop.write_inputs(tmp_path_factory.mktemp("messy"), messy.tables(seed=1))


@pytest.fixture(scope="session")
def unsound_folder(tmp_path_factory) -> str:
    tables = messy.tables_with_invalid_baseline(seed=2)
    return shop.write_inputs(tmp_path_factory.mktemp("unsound"), tables)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    tables = {name: table.slice(0, 0) for name, table in messy.tables(seed=1).items()}
    return shop.write_inputs(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.at(spark, str(tmp_path / "a lake"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
