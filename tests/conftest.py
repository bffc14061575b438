"""Shared fixtures: one local Spark session, the test dataset folders, and a
comparison of a Spark result with expected-result SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time
from collections import Counter

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from userprism.sources.exports import RAW_TABLES, export_path

# Collected timestamps become naive local datetimes; the expected results are UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf(data_root: str) -> str:
    """The smallest scale, used by most tests."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("userprism-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None and not session.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="userprism-test-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="userprism-test-out-")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in (*RAW_TABLES, "content_products"):
        path = export_path(root, t)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df: DataFrame, root: str, sql: str) -> int:
    """The Spark result equals the expected-result SQL's rows as a multiset, column by column."""
    cols, expected = duck(root, sql)
    assert df.columns == cols, (df.columns, cols)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:2]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:2]}"
    )
    return sum(got.values())
