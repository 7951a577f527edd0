"""Fixtures shared by all tests."""

import os

import hypothesis
import pytest

from barhouse.session import start_session
from barhouse.sources.catalog import create_temp_database
from barhouse.sources.lake import Lake
from barhouse.sources.snapshot import Snapshot
from barhouse.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.building import write_snapshot

# Disable deadlines: the first example may be delayed by imports or a busy Spark session.
hypothesis.settings.register_profile("patient", deadline=None)
hypothesis.settings.load_profile("patient")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a Spark session in a time zone with daylight saving to expose time zone dependence."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g"
            " -Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = start_session("barhouse-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Snapshot(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "the lake"), create_temp_database(spark))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the warehouse"))
