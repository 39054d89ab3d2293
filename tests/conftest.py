"""Shared fixtures: one local Spark session and DuckDB views over test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` table folders; it has no default.
"""

from __future__ import annotations

import decimal
import os
import tempfile
import uuid
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from fraudlens.sources.catalog import Namespace

RAW_TABLES = [
    "customers",
    "accounts",
    "devices",
    "customer_devices",
    "account_transactions",
    "fraud_alerts",
    "customer_signups",
    "identity_lookup",
    "transaction_arrivals",
]


def data_dir(name: str) -> str:
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"test tables {path} are not present")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("fraudlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not (sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()):
        sc.setCheckpointDir(f"{scratch}/steps")
    yield session


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture
def ns(spark) -> Namespace:
    """An empty namespace of the catalog, for one test."""
    return Namespace(spark, f"test_{uuid.uuid4().hex}")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return str(v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    res = duck(folder).execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(x) for x in r) for r in res.fetchall()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    cols, expected = sql_rows(folder, sql)
    got = spark_rows(df)
    assert df.columns == cols
    if ordered:
        assert got == expected
    else:
        assert Counter(got) == Counter(expected)
