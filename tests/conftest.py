"""Shared fixtures: one local Spark session and the sample data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from daybook.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "daybook-tests", {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-tests-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="daybook-test-run-")


def canon(items):
    """Tuples sorted with NULLs last, so both sides of a comparison sort alike."""
    return sorted((tuple(r) for r in items), key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def rows(df):
    """Collected rows as plain tuples, sorted for comparison."""
    return canon(df.collect())
