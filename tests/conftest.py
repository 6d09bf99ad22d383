"""Shared fixtures for the Spark session and sample data."""

import os

import pytest

from reelmill.session import build_session
from tests.helpers import changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Simulate a JVM without a UTF-8 locale, as found on many clusters.
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
            # These two settings let the many short test jobs share the codegen cache.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins so small tables use the same code paths as large ones."""
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
