"""Spark session and test data fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from shopwatch.session import build_session, overridden
from tests import odd_data
from tests.support import splitting_everything

# Tests compile thousands of tiny plans and run each once, so the C2 JIT is not worth its overhead.
FAST_STARTUP_JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:MetaspaceSize=512m",
    "-XX:+UseParallelGC",
    "-Xms1g",
]


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use an unusual session time zone to check that results do not depend on it.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(FAST_STARTUP_JVM_OPTIONS),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("shopwatch-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> Path:
    """Return a directory of small edge-case tables with many ties, boundary gaps and dirty rows."""
    return odd_data.write_tables(tmp_path_factory.mktemp("odd-shop"), odd_data.tables())


@pytest.fixture(scope="module")
def few_state_stores(spark):
    """Reduce shuffle partitions for modules that start many streaming queries.

    Each query opens one state store per partition.
    """
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_plan(request):
    """Run a test twice: with the default small-data plan and with hot-key splitting forced."""
    if request.param == "whole keys":
        yield
    else:
        with splitting_everything():
            yield
