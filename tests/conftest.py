"""Shared fixtures: one local Spark session in UTC, and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
import time
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    from loglens.session import get_session

    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = get_session(
        app_name="loglens-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": f"{scratch}/checkpoint", "spark.sql.adaptive.enabled": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")
