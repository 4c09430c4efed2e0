"""Shared fixtures: one local Spark session and the landed test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from rallylog.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="rallylog-tests", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        # Tiny scan blocks so every ordered scan carries values across blocks.
        "spark.rallylog.scan.blockRows": "16",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return str(data_root / "sf0.01")
