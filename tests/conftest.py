"""Shared fixtures: one local Spark session and the sample export folders.

The folder holding the sample exports (sf0.001, sf0.01, sf0.1, odd) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest

from slotlake.session import build_session


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="slotlake-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="slotlake-test-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a, e = Counter(actual), Counter(expected)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}")
