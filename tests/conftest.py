"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` must name the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tripwise.session import build_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tripwise-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripwise-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables_small() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def tables_large() -> str:
    return os.path.join(data_dir(), "sf0.1")


@pytest.fixture(scope="session")
def tables_tiny() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    """Small copies of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir(), "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tripwise-test-")
