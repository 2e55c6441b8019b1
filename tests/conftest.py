"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tallystream.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="tallystream-tests",
                            checkpoint_dir=tempfile.mkdtemp(prefix="tallystream-tests-"))
    yield session


@pytest.fixture(scope="session", params=["odd", "sf0.001"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")
