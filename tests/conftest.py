"""Shared fixtures: one local Spark session and the folders of test tables.

The folder that holds the scale-factor subfolders (sf0.001, sf0.01, sf0.1)
comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os

import pytest

from gearwatch.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("gearwatch-tests", cores=4, shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")
