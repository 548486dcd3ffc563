"""Shared fixtures: one local Spark session, the test-data folder, and a DuckDB connection
with the source tables registered as views for the independent SQL checks."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from reelstar.schemas import SOURCE_TABLES
from reelstar.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelstar-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def warehouse_dir(spark):
    folder = tempfile.mkdtemp(prefix="reelstar-test-wh-")
    spark.conf.set("reelstar.warehouse.dir", folder)
    return folder


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_medium() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    return folder


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')"
        )
    return con


_facts: dict[str, object] = {}


def duck_with_fact(spark, folder: str) -> duckdb.DuckDBPyConnection:
    """The source tables, and the revenue fact as Spark resolves it, for statements on reports."""
    from reelstar.plans.warehouse import Warehouse

    if folder not in _facts:
        _facts[folder] = Warehouse(spark, folder).fact.drop("revenue_id").toArrow()
    con = duck(folder)
    con.register("fact", _facts[folder])
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 2)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_matches_sql(df, con, sql: str, ordered: bool = False):
    """The DataFrame holds exactly the rows the SQL returns (column order as listed)."""
    got = [tuple(r) for r in df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert list(df.columns) == names, (df.columns, names)
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in want]
    else:
        g, w = normalized(got), normalized(want)
        assert len(g) == len(w), (len(g), len(w))
        assert g == w
