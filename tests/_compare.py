"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["shop_customers", "shop_orders", "shop_order_items", "shop_products", "shop_order_exports"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _coarse(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 3)
    return norm(v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return norm(a) == norm(b)


def same_rows(got_rows, exp_rows) -> bool:
    """Equal as multisets, floats equal to about nine significant digits."""
    if multiset(got_rows) == multiset(exp_rows):
        return True
    if len(got_rows) != len(exp_rows):
        return False

    def key(r):
        return tuple(("~", str(type(x)), str(_coarse(x))) for x in r)

    a, b = sorted(got_rows, key=key), sorted(exp_rows, key=key)
    return all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(a, b))


def assert_same(df, con, sql: str):
    got_rows = [tuple(r) for r in df.collect()]
    exp_rows = [tuple(r) for r in con.execute(sql).fetchall()]
    got, exp = multiset(got_rows), multiset(exp_rows)
    extra, missing = got - exp, exp - got
    assert same_rows(got_rows, exp_rows), f"spark-only {list(extra.elements())[:3]} duckdb-only {list(missing.elements())[:3]}"
