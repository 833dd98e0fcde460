"""Shared fixtures: a local Spark session and the table folders.

``TEST_DATA_DIR`` names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["ratings", "movies", "profiles", "rating_lines", "movie_lines", "title_searches"]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reelstat-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("reelstat-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_dir(), "odd")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:10] if type(v).__name__ == "date" else v.isoformat()
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str, ordered: bool = False):
    cols, rows = duck_rows(tables_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    want = [tuple(_norm(x) for x in r) for r in rows]
    if ordered:
        assert got == want
    else:
        gc, wc = Counter(got), Counter(want)
        missing = list((wc - gc).items())[:5]
        extra = list((gc - wc).items())[:5]
        assert gc == wc, f"missing {missing} extra {extra} (got {len(got)}, want {len(want)})"
