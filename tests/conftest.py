"""Shared fixtures: the Spark session and the test archive directories."""

import os
from pathlib import Path

import pytest

from dewline.session import CHECKPOINT_SETTING, build_session
from tests.awkward import write_edge_case_archive
from tests.building import write_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large, half-hour UTC offset, since no result may depend on the time zone."""
    conf = {
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.session.timeZone": "America/St_Johns",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory that holds the sample archives, one per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_archive(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def small_archive(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def large_archive(sample_tables) -> str:
    return str(sample_tables / "sf0.1")


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))
