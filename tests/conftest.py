"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from starmart.session import build_session
from tests.awkward_data import write_skewed_dirty_copy
from tests.support import large_table_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config_overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": tmp_path_factory.mktemp("catalog").as_uri(),
        # Failures that a test injects within seconds of each other may all hit the same stage.
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("starmart-tests", "local[*]", config_overrides)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture
def as_if_large(spark):
    with large_table_plans(spark):
        yield


@pytest.fixture(scope="session")
def awkward_copy(sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_skewed_dirty_copy(sample_dir, output_dir)
    return str(output_dir)


@pytest.fixture
def awkward_dir(awkward_copy, as_if_large) -> str:
    """Sample tables with hot keys, duplicates and extra nulls, queried with large-table plans."""
    return awkward_copy


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
