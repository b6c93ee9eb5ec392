"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("purchases", "dose_orders", "ad_campaign", "product_reviews", "stop_terms")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v if digits is None else round(v, digits)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def normalise(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def assert_same(df, tables_dir: str, sql: str, digits: int = 6, rel_tol: float = 1e-6):
    cols, expected = duck_rows(tables_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalise(got, None), normalise(expected, None)
    g = sorted(g, key=lambda r: repr(tuple(_norm(v, digits) for v in r)))
    e = sorted(e, key=lambda r: repr(tuple(_norm(v, digits) for v in r)))
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
