"""Shared fixtures: one local Spark session and the evidence tables at three scales.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from authtrail.session import build_session


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="authtrail-tests-")
    session = build_session("local[4]", "authtrail-tests", 8, {
        "spark.checkpoint.dir": scratch,
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_root("sf0.001")
