"""Shared fixtures for the Spark session and sample tables."""

import os

import pytest

from marketlens.schemas import TABLE_SCHEMAS
from marketlens.session import build_session
from tests import odd_rows
from tests.support import LARGE_DATA_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Sample tables covering the common data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """The smallest sample tables, for tests that run a job several times."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the large-input code paths."""
    for key, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_DATA_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Hand-written tables of edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        market_prices=odd_rows.market_prices(),
        raw_records=odd_rows.raw_records(),
        station_hours=odd_rows.station_hours(),
        stations=odd_rows.stations(),
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Every input table with its schema but no rows."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture(scope="session", params=["sample", "odd"])
def any_dir(request, data_dir, odd_dir):
    """Run a test on both the sample tables and the edge-case tables."""
    return data_dir if request.param == "sample" else odd_dir
