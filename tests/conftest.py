"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.settings import LOW_THRESHOLD_CONF, settings
from varve import Warehouse, build_session
from varve.session import create_control_table

# The tests run many tiny queries, for which the optimising JIT compiler is not worth its overhead.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone with daylight saving, which must not affect results."""
    return build_session(
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema string and rows."""
    return lambda schema, *rows: create_control_table(spark, rows, schema)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Lower the thresholds so small inputs exercise the hot-key and large-table code paths."""
    with settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["small", "as if large"])
def at_any_size(spark, request) -> Iterator[None]:
    """Run a test on both the default code paths and those for hot keys and large tables."""
    with settings(spark, {} if request.param == "small" else LOW_THRESHOLD_CONF):
        yield
