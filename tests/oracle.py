"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``root`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], digits: int = 6) -> None:
    """Order-insensitive equality with floats compared to ``digits`` places."""
    a = sorted((tuple(_norm(v, digits) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=10 ** -digits), (x, y)
            else:
                assert u == v, (x, y)


def assert_matches_sql(df, sql: str, root: str, digits: int = 6) -> None:
    """The Spark frame equals the DuckDB answer, column by column."""
    con = duck(root)
    expected = con.execute(sql).fetchall()
    assert list(df.columns) == [d[0] for d in con.execute(sql).description], \
        (df.columns, [d[0] for d in con.execute(sql).description])
    assert_same_rows(rows_of(df), expected, digits)
