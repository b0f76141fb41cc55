"""Spark session and dataset fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest

from tests import awkward
from tests.support import write_tables
from tillworks.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "2g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tillworks-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that uses large-table query plans on small data, in a time zone with daylight saving.

    Automatic broadcast joins and AQE shuffle partition coalescing are disabled.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def tables_dir():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def sample_dir(tables_dir):
    return f"{tables_dir}/sf0.001"


@pytest.fixture(scope="session")
def larger_dir(tables_dir):
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)
