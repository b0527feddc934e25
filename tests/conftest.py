"""Shared fixtures: one local Spark session and helpers to compare results.

The folder holding the generated test tables (``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``) comes from the environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagreach import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-")
    session = build_session("local[4]", "tagreach-tests", {
        "spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": checkpoints})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _rounded(columns: list[str], schema: T.StructType) -> str:
    out = []
    for c in columns:
        q = f'"{c}"'
        t = schema[c].dataType
        if isinstance(t, T.DoubleType):
            out.append(f"round({q}, 6) AS {q}")
        elif isinstance(t, T.ArrayType) and isinstance(t.elementType, T.DoubleType):
            out.append(f"list_transform({q}, lambda x: round(x, 6)) AS {q}")
        elif isinstance(t, T.TimestampType):
            out.append(f"CAST({q} AS TIMESTAMPTZ) AS {q}")
        else:
            out.append(q)
    return ", ".join(out)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def assert_same_as_sql(df: DataFrame, sql: str, folder: str, scratch: str) -> int:
    """Assert that ``df`` holds the same multiset of rows as ``sql`` over ``folder``.

    Doubles are compared to six decimals.  Returns the row count.
    """
    path = f"{scratch}/result"
    df.write.mode("overwrite").parquet(path)
    con = duck(folder)
    con.execute(f"CREATE TEMP TABLE expected AS {sql}")
    cols = [r[0] for r in con.execute("DESCRIBE expected").fetchall()]
    assert cols == df.columns
    p = _rounded(df.columns, df.schema)
    got = f"SELECT {p} FROM read_parquet('{path}/*.parquet')"
    want = f"SELECT {p} FROM expected"
    extra = con.execute(f"SELECT * FROM ({got} EXCEPT ALL {want}) LIMIT 5").fetchall()
    missing = con.execute(f"SELECT * FROM ({want} EXCEPT ALL {got}) LIMIT 5").fetchall()
    assert not extra and not missing, f"unexpected {extra}, missing {missing}"
    return con.execute(f"SELECT count(*) FROM ({got})").fetchall()[0][0]
