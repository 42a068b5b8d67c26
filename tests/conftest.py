"""Fixtures for the shared Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from fieldlens.session import build_session
from fieldlens.sources.store import Store
from fieldlens.sources.tables import SCHEMAS
from tests import awkward_tables
from tests.support import LARGE_SCALE_CONFIG, append_rows, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a zone with daylight saving time to expose timestamps that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_rows(folder, table, [])
    return str(folder)


@pytest.fixture
def store(spark, tmp_path):
    return Store.open(spark, str(tmp_path / "out"))


@pytest.fixture
def at_scale(spark):
    with session_settings(spark, LARGE_SCALE_CONFIG):
        yield
