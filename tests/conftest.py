"""Shared fixtures: a local Spark session and scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from lakeshore.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lakeshore-test-")
    session = build_session("local[8]", "lakeshore-tests", 8, {
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "8g",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="lakeshore-case-")
