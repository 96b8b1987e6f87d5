"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dirs() -> list[str]:
    """The smallest scale plus the copy with nulls, repeated rows and repeated keys."""
    dirs = [os.path.join(data_root(), "sf0.001")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.fixture(scope="session")
def spark():
    from tallo.session import build_session

    scratch = tempfile.mkdtemp(prefix="tallo-test-")
    session = build_session(
        "local[4]",
        "tallo-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tallo-case-")
