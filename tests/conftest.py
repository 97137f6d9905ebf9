"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from logtally.operators.skew import BROADCAST_LIMIT_SETTING
from logtally.session import build_session, overridden
from tests import made_up

# Disable partition coalescing and broadcast joins so small inputs exercise the same code paths as large tables.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    BROADCAST_LIMIT_SETTING: "0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with daylight saving. Results must not depend on the time zone."""
    session = build_session(
        "logtally tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Run the test with ``LARGE_DATA_SETTINGS`` applied."""
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample dataset directory: two weeks of logs at scale factor 0.01."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Return a directory of small synthetic tables covering ties, boundary values, nulls and malformed input."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("rough"), made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory containing an empty version of every table."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "rough_dir"])
def data_dir(request):
    """Run the test on the sample dataset, then on the edge-case tables with ``LARGE_DATA_SETTINGS``."""
    if request.param == "rough_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
