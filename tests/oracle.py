"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("stop_delays", "decoded_feeds", "tracked_feeds", "bronze_lines", "feed_payloads", "route_mart")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "asDict"):
        return ("d", tuple((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return ("d", tuple((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    def k(v):
        if v[0] == "f":
            return ("f", round(v[1], 6))
        if v[0] == "l":
            return ("l", tuple(k(x) for x in v[1]))
        if v[0] == "d":
            return ("d", tuple((n, k(x)) for n, x in v[1]))
        return v
    return tuple(repr(k(v)) for v in row)


def _close(a, b, rel=1e-9):
    if a[0] == "f" and b[0] in ("f", "v") or b[0] == "f" and a[0] in ("f", "v"):
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    if a[0] == "d" and b[0] == "d":
        return len(a[1]) == len(b[1]) and all(
            n == m and _close(x, y, rel) for (n, x), (m, y) in zip(a[1], b[1])
        )
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(df, root, sql, rel=1e-9, ordered=False):
    con = duck(root)
    columns, expected = rows_of_duck(con, sql)
    got = rows_of_spark(df, columns)
    assert len(got) == len(expected), f"{len(got)} rows from Spark, {len(expected)} from SQL"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for c, a, b in zip(columns, g, e):
            assert _close(a, b, rel), f"column {c}: spark {a} vs sql {b}\nrow spark {g}\nrow sql {e}"
