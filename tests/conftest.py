"""Shared fixtures: one Spark session for all tests, and input data directories for the reports."""

import pytest

from loadloom.operators import joins
from loadloom.session import build_session, settings
from loadloom.tables.warehouse import Warehouse
from tests import odd_data
from tests.support import CLUSTER_LIKE_CONF, get_fixture_dir

# Reduce planning and compilation overhead, which dominates the runtime of small queries.
FAST_STARTUP_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "loadloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            **FAST_STARTUP_CONF,
            # A zone with daylight saving time exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster(spark, monkeypatch):
    """Yield the session set to plan small inputs like large ones: shuffles, many tasks, salting."""
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SLICE", 2)
    with settings(spark, CLUSTER_LIKE_CONF):
        yield spark


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_data.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["given", "odd", "empty"])
def data_dir(request, tmp_path_factory, odd_dir):
    if request.param == "empty":
        return odd_data.write(tmp_path_factory.mktemp("empty"), empty=True)
    return odd_dir if request.param == "odd" else get_fixture_dir("sf0.01")
