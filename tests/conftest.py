"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest
from tablemend.session import build_session
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import SCHEMAS, write_tables
from tests.support.worked_example import build_example_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-Xms4g -XX:+AlwaysPreTouch",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    # Use a time zone with daylight saving to expose results that depend on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), build_example_tables())


@pytest.fixture(scope="session")
def malformed_dir(tmp_path_factory):
    """Dataset with an easily missed synthetic malformed timestamp: in an orphan row, after a null."""
    tables = build_example_tables((127, None, None, None, None, "junk"))
    return write_tables(tmp_path_factory.mktemp("malformed"), tables)
