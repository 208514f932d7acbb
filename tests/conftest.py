"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from bazaar.session import local_session
from bazaar.sources.tables import TABLES


def data_dir(scale: str) -> str:
    """Folder of one scale of the store tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="bazaar-test-ckpt-")
    session = local_session("bazaar-tests", shuffle_partitions=8, checkpoint=ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root01() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck01(root01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root01}/{t}.parquet'")
    yield con
    con.close()


def normalize(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def assert_same(df, duck, sql):
    got = normalize(df.collect())
    exp = normalize(duck.execute(sql).fetchall())
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
