"""Shared fixtures: one local Spark session, the test tables, and result comparison helpers."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from roomreel.session import build_session

TABLES = ["rooms", "students", "intake_records", "category", "film", "film_category", "actor", "film_actor",
          "inventory", "renter", "rental", "payment", "room_capacity", "student_listings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset_dirs() -> list[str]:
    root = data_root()
    names = ["odd", "sf0.001", "sf0.01"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="roomreel-test-checkpoint-")
    session = build_session("local[8]", shuffle_partitions=8, extra_conf={"spark.checkpoint.dir": folder})
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return ("num", float(value))
    if isinstance(value, float):
        return ("num", value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    return ("v", value)


def _key(row):
    return tuple((k, repr(v)) if k != "num" else (k, round(v, 6)) for k, v in row)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(actual, expected, ordered: bool = False):
    """Compare two row collections as multisets (or in order), numbers with a tiny tolerance."""
    a = [tuple(_norm(v) for v in r) for r in actual] if ordered else normalise(actual)
    e = [tuple(_norm(v) for v in r) for r in expected] if ordered else normalise(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re in zip(a, e):
        assert len(ra) == len(re) and all(_close(x, y) for x, y in zip(ra, re)), f"{ra} != {re}"
