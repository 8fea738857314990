"""Shared pytest fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.support.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a time zone with DST. Results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the medium-scale sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write small edge-case tables with ties, boundary values, unusual names and malformed documents."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def data_dirs(sample_dir, awkward_dir):
    """Return both dataset directories, keyed by name."""
    return {"sample": sample_dir, "awkward": awkward_dir}
