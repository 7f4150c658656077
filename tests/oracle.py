"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from wardline.sources.schemas import TABLES


def duck(root: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(root: str, sql: str):
    con = duck(root)
    res = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in res), key=_key)


def assert_same(df, root: str, sql: str, ignore: tuple[str, ...] = ()):
    cols = df.columns
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = [tuple(r[i] for i in keep) for r in rows_of_spark(df)]
    con = duck(root)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert names == cols, f"columns differ: {names} vs {cols}"
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    want = sorted((tuple(r[i] for i in keep) for r in want), key=_key)
    got = sorted(got, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\n spark {a}\n sql   {b}"
