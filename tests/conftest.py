"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crashsift.session import get_spark_session
from tests.made_up import make_edge_case_tables
from tests.support import create_data_folder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_spark_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST exposes any conversion of the timezone-naive accident timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Create a shared data folder from `make_edge_case_tables`. Tests must treat it as read-only."""
    return create_data_folder(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
    )
