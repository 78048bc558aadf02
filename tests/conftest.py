"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from meterhouse.session import start_session
from meterhouse.sources.folders import Folder
from tests.builders import write_tables
from tests.odd_rows import EDGE_CASE_ROWS
from tests.settings import SMALL_DATA_SETTINGS

# Tuned for many short jobs, where little code runs long enough to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-Xms2g",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--data-set",
        default="sf0.01",
        help="the subfolder of TEST_DATA_DIR that the jobs run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with daylight saving time, which must not affect any result."""
    settings = {
        **SMALL_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return the directory containing all input tables."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{request.config.getoption('--data-set')}"


@pytest.fixture(scope="session")
def odd_data_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the input tables with extra rows for all known edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), base_dir=data_dir, **EDGE_CASE_ROWS
    )


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> Folder:
    """Return a fresh temporary folder for output tables."""
    return Folder(spark, str(tmp_path / "warehouse"))
