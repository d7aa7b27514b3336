"""Shared fixtures: a local Spark session, the farm tables and DuckDB over the same files."""

from __future__ import annotations

import tempfile

import duckdb
import pytest

from farm_data import scale_dir
from furrow.session import build_session
from furrow.sources.schemas import SCHEMAS
from furrow.sources.tables import scan_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "furrow-tests",
        {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="furrow-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def tables_small(spark):
    return scan_tables(spark, scale_dir("sf0.001"), surveys=True)


@pytest.fixture(scope="session")
def tables_mid(spark):
    return scan_tables(spark, scale_dir("sf0.01"), surveys=True)


@pytest.fixture(scope="session")
def tables_odd(spark):
    return scan_tables(spark, scale_dir("odd"))


def duck_over(folder: str):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_mid():
    return duck_over(scale_dir("sf0.01"))


@pytest.fixture(scope="session")
def duck_odd():
    return duck_over(scale_dir("odd"))


@pytest.fixture(scope="session")
def duck_small():
    return duck_over(scale_dir("sf0.001"))
