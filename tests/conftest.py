"""Shared fixtures: one Spark session, the sample datasets, and an empty store."""

import os
from pathlib import Path

import pytest

from blotter.session import local_session
from blotter.sinks.file_table import FileStore
from tests.made_up import write_edge_case_dataset, write_dataset


def samples_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session in a time zone with daylight saving time, which must never affect results."""
    session = local_session(
        settings={
            "spark.driver.memory": "4g",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """The sample dataset of about 12,000 incidents."""
    return str(samples_folder() / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """The sample dataset of about 120,000 incidents."""
    return str(samples_folder() / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A synthetic edge-case dataset with many ties, boundary values, gaps and duplicates."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset without incidents, messages, lines or files."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return FileStore(spark, str(tmp_path / "store"))
