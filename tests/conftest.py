"""Shared fixtures: one local Spark session and the folder holding the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from demandgap.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, app_name="demandgap-tests")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="demandgap-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
