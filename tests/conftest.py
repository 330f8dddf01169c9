"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fillbook.runtime import CHECKPOINT_DIR_KEY, build_session, session_settings
from tests.support.plans import LARGE_INPUT_SETTINGS

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a non-UTC time zone to catch results that depend on it. Failed tasks are retried once."""
    settings = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The JVM's optimizing JIT compiler is not worth its overhead on such small inputs.
        "spark.driver.extraJavaOptions": "-Xmn600m -XX:ReservedCodeCacheSize=500m -XX:TieredStopAtLevel=1",
    }
    session = build_session("local[4, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force small inputs through the large-input code paths."""
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["whole", "split"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the default and the large-input settings."""
    if request.param == "split":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])
