"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from connrate.session import build_session, configured
from tests.made_up import make_edge_case_tables, write_tables
from tests.support import LOW_LIMITS_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "connrate-tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_rows():
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory, odd_rows):
    return write_tables(tmp_path_factory.mktemp("odd"), files=3, **odd_rows)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def cramped(spark):
    with configured(spark, LOW_LIMITS_CONF):
        yield spark
