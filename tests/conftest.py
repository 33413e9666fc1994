"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from creasekit.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="creasekit-tests-")
    session = local_session(
        extra_conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def as_rows(rows) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    out = [tuple(normalize(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))


def assert_same_rows(actual, expected, rel=1e-6):
    a, e = as_rows(actual), as_rows(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-6), (ra, re_)
            else:
                assert va == ve, (ra, re_)
