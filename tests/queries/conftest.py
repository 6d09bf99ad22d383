"""Fixtures for running every query against the sample, edge-case and empty datasets."""

import pytest

from tests.helpers import changed_settings, write_data_dir
from tests.odd_data import generate_edge_case_tables

# Run the edge-case dataset with large-table query plans (no broadcast joins or partition
# coalescing) and a session time zone far from UTC.
_STRESS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, spark):
    with changed_settings(spark, _STRESS_SETTINGS if request.param == "odd" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")
