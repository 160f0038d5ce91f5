"""Compare a Spark result with DuckDB running SQL over the same tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("store_sales", "store", "store_returns", "item", "store_sales_text", "store_text")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", v)


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        return x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q) for p, q in zip(a[1], b[1]))
    return a == b


def assert_same(spark_rows, duck_rows, ordered: bool) -> None:
    left = [tuple(_norm(v) if v is not None else ("z", None) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) if v is not None else ("z", None) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left = sorted(left, key=repr)
        right = sorted(right, key=repr)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b) and all(_close(p, q) for p, q in zip(a, b)), f"row {i}: {a} != {b}"
