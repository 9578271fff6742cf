"""Shared fixtures for the Spark session and input tables."""

import os

import pytest

from stockflow.layers import Layers
from stockflow.session import build_session, session_settings
from tests.awkward import write_edge_case_tables
from tests.support import DISTRIBUTED_SETTINGS, InputTables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Dates must be UTC in any session. This zone is far from UTC and has a DST transition within the data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("stockflow-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def distributed(spark):
    """Force large-scale execution plans on small data: many partitions and shuffle joins."""
    with session_settings(spark, DISTRIBUTED_SETTINGS):
        yield


@pytest.fixture
def layers(spark, tmp_path):
    return Layers(spark, str(tmp_path / "layers"))


@pytest.fixture(scope="session")
def sample():
    return InputTables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    """Provide the sample tables with default query planning, and the edge-case tables with many partitions."""
    if request.param == "awkward":
        request.getfixturevalue("distributed")
    return request.getfixturevalue(request.param)
