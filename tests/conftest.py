"""Shared fixtures for the Spark session and source datasets."""

import os
from pathlib import Path

import pytest

from tests.odd_rows import generate_edge_case_tables
from tests.support import write_source_tables
from tillstar.session import scoped_settings, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving time to catch time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = start_session("tillstar-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    """Return the path to a source dataset with 5,000 sales."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def typical() -> str:
    """Return the path to a source dataset with 50,000 sales."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Write a small edge-case dataset with several files per table and return its path."""
    return write_source_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(), files=3
    )


@pytest.fixture
def target(tmp_path) -> str:
    """Return a temporary output path for the warehouse."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
