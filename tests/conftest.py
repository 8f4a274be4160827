"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from marketlens.session import local_session

RAW_TABLES = ("shop_orders", "customers", "order_items", "payments", "products", "sellers",
              "geolocation", "category_translation", "reviews_raw")


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app_name="marketlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="marketlens-test-")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm_value(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def norm_rows(rows):
    return [tuple(_norm_value(v) for v in row) for row in rows]


def _sort_key(row):
    return tuple((v is None, str(type(v)), (round(v, 6) if isinstance(v, float) else v) if v is not None else 0)
                 for v in row)


def assert_same_rows(actual, expected, ordered: bool = False):
    a = norm_rows(actual)
    e = norm_rows(expected)
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), \
            f"row {i} differs: {x} != {y}"


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False):
    actual = [tuple(r) for r in df.collect()]
    expected = duck_rows(data_dir, sql)
    assert_same_rows(actual, expected, ordered=ordered)
