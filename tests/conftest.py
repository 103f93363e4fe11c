"""Shared fixtures: one local Spark session, the test tables, a DuckDB connection."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from linesmith.session import local_session

TABLES = [
    "text_lines",
    "phrase_lines",
    "vector_lines",
    "tally_lines",
    "means_files",
    "query_points",
]


def make_spark():
    """The local session the tests share, with a private checkpoint folder if unset."""
    session = local_session(4, shuffle_partitions=8, app="linesmith-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="linesmith-test-ckpt-"))
    return session


@pytest.fixture(scope="session")
def spark():
    return make_spark()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(value):
    """A comparable form of a value: lists as tuples, dates as text, NaN as a marker."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def coarse(value):
    """A sort key that rounds floats, so rows pair up despite summation order."""
    if isinstance(value, float) and not math.isinf(value):
        return round(value, 3)
    if isinstance(value, tuple):
        return tuple(coarse(v) for v in value)
    return value


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        # Sums of doubles depend on their order, which differs between engines.
        return a == b or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(values) -> list[tuple]:
    rows = [tuple(norm(v) for v in r) for r in values]
    return sorted(rows, key=lambda r: repr(coarse(r)))


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    got = rows_of(spark_df.collect())
    want = rows_of(duck(tables_dir).execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if not close(g, w)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
