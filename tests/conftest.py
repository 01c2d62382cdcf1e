"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from mendspark.session import build_session, shared_dir
from mendspark.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="session")
def spark():
    session = build_session("mendspark-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.sql.execution.arrow.pyspark.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return str(value.quantize(decimal.Decimal("0.01")))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, base_dir: str, sql: str):
    """The DataFrame equals the SQL result as a multiset of rows, with the same column names."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert df.columns == cols
    got = normalize_rows(df.collect())
    want = normalize_rows(expected)
    assert len(got) == len(want)
    assert got == want
