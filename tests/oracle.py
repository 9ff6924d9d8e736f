"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _key(row):
    return repr(row)


def assert_matches(df: DataFrame, sql: str, root: str) -> int:
    cols, expected = duck_rows(sql, root)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = sorted((norm(tuple(r)) for r in df.collect()), key=_key)
    want = sorted((norm(tuple(r)) for r in expected), key=_key)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}")
    return len(got)
