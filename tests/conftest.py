"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import tempfile

import pytest

from table_helpers import sf_dir

from hearthlake.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "hearthlake-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={"spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hearthlake-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return sf_dir("odd")
