"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from agora.session import build_session

STORE = ["users", "questions", "question_follows", "replies", "question_likes", "user_changes", "question_submissions", "edge_changes"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"}
    if not SparkConf().get("spark.checkpoint.dir"):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="agora-ckpt-", dir="/tmp")
    session = build_session("local[4]", "agora-tests", **conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="agora-test-", dir="/tmp")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in STORE:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    if isinstance(v, dict):  # DuckDB's struct; Spark's is a tuple
        return tuple(v.values())
    if isinstance(v, list):
        return [_norm(x) for x in v]
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write hand-made rows as `<table>.parquet` files with the raw declared schemas."""
    from agora.schema import spec

    for name, rows in tables.items():
        spark.createDataFrame(rows, spec(name).struct()).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
