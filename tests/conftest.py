"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from cineledger.session import session_builder
from tests.awkward_tables import write_edge_case_tables
from tests.support import MANY_PARTITIONS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> Path:
    """Return a directory of edge-case tables with ties, nulls, duplicates and boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def many_partitions(spark):
    with settings(spark, MANY_PARTITIONS):
        yield
