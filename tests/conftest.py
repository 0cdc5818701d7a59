"""Shared fixtures: a local Spark session, the test-data folders and a
DuckDB connection over the same tables for reference SQL."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.compare import duck_connection

TABLES = ["forecast_snapshots", "fetch_responses", "forecast_cities", "forecast_history"]


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from stratus.session import build_session
    warehouse = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8",
                                              "spark.driver.memory": "4g",
                                              "spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def duck_small(sf_small):
    return duck_connection(sf_small, TABLES)


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
