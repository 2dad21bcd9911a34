"""Comparing a DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "raw_gem_purchases",
    "raw_card_upgrades",
    "raw_chest_openings",
    "raw_player_trades",
    "player_roster",
    "card_catalog",
    "upgrade_costs",
    "chest_types",
    "gem_packs",
    "topic_records",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 2 and a[0] == "num" and b[0] == "num":
            x, y = a[1], b[1]
            return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    """Same rows (as a bag, or in order when `ordered`) in both engines."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    cur = con.execute(sql)
    want = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    names = [d[0] for d in cur.description]
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got.sort(key=_key)
        want.sort(key=_key)
    for g, w in zip(got, want):
        assert _close(g, w), (g, w)
