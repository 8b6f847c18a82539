"""Shared fixtures: one local Spark session and DuckDB views over the store tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tessera.session import build_session, ensure_checkpoint_dir
from tessera.sources.tables import STORE_TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app_name="tessera-tests")
    s.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(s)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_for(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in STORE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def normalize(value):
    """Order-insensitive, type-tolerant form of one result row value."""
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return normalize(tuple(value))
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def same_rows(spark_rows, sql_rows) -> bool:
    a = sorted((normalize(tuple(r)) for r in spark_rows), key=repr)
    b = sorted((normalize(tuple(r)) for r in sql_rows), key=repr)
    return a == b


DOC_SCHEMA = ("batch_id BIGINT, doc_name STRING, doc_format STRING, project_id STRING, role STRING, "
              "is_dry_run BOOLEAN, submitter STRING, received_ts TIMESTAMP, body STRING")


def make_docs(spark, docs):
    """Submitted documents from (batch_id, doc_name, doc_format, body) tuples.

    The bodies are made up for the tests; project, role and submitter are fixed.
    """
    import datetime as dt
    ts = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(b, n, f, "P-ONE", "create", False, "tester", ts, body) for b, n, f, body in docs], DOC_SCHEMA)


@pytest.fixture(scope="session")
def dictionary(spark, small_root):
    return spark.read.parquet(os.path.join(small_root, "dictionary.parquet"))
