"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from keyloom import settings
from tests.odd_tables import generate_edge_case_tables
from tests.support import TINY_LIMITS, write_tables


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    """Create a local session with an unusual time zone to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample dataset."""
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the path to a sample dataset large enough to validate estimates."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Return the path to a sample dataset large enough to evaluate a model."""
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables with ties, nulls, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def tiny_limits(spark):
    """Lower the thresholds so small inputs exercise the query plans for large and skewed data."""
    with settings.overridden(spark, TINY_LIMITS):
        yield
