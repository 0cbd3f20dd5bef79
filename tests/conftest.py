"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["building_units", "building_codebook", "household_units", "health_demo", "health_dental",
          "batting_stints", "tree_growth", "screening_persons", "screening_exams"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("surveyframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="surveyframe-test-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="surveyframe-run-")


@pytest.fixture
def table() -> str:
    """Name of a table that no other test uses."""
    return f"test_{uuid.uuid4().hex}"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return float(f"{v:.9g}")
    return v


def canonical(rows) -> list[tuple]:
    """Rows as sorted tuples with doubles rounded to 9 significant digits."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql: str, folder: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """The DataFrame and the DuckDB query give the same columns and rows."""
    cur = duck(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    assert df.columns == cols
    expected = canonical(cur.fetchall())
    got = canonical(df.collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, e)
            else:
                assert a == b, (g, e)
