"""Shared fixtures: one local Spark session and the folder of test tables."""

import os

import pytest

from shopsense.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "shopsense-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]
