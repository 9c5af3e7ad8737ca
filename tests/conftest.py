"""Fixtures for the shared Spark session and the export directories used as job inputs."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tests.marketplace import generate_dirty_marketplace, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    # Allow two attempts per task, mirroring retries after executor loss on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("odd"), **generate_dirty_marketplace())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def exports(tmp_path_factory):
    """Return a factory that writes rows to a new export directory; omitted tables are empty."""
    return lambda **tables: write_exports(tmp_path_factory.mktemp("exports"), **tables)
