"""Shared fixtures: one local Spark session and the test tables' folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from sluice.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sluice-tests-")
    session = build_session(
        "local[4]",
        "sluice-tests",
        shuffle_partitions=8,
        extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="sluice-test-run-")
