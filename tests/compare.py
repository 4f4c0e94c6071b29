"""Result comparison against an independent SQL engine (DuckDB)."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("store_sales", "stores", "store_sales_text", "store_text")


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("l", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v.asDict().values()))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("0",)
    return ("s", v)


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def rows_match(got: list[tuple], want: list[tuple], ordered: bool) -> tuple[bool, str]:
    g = [tuple(_norm(v) for v in r) for r in got]
    w = [tuple(_norm(v) for v in r) for r in want]
    if len(g) != len(w):
        return False, f"row count {len(g)} != {len(w)}"
    if not ordered:
        g, w = sorted(g, key=repr), sorted(w, key=repr)
    for i, (x, y) in enumerate(zip(g, w)):
        if len(x) != len(y) or not all(_close(a, b) for a, b in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""
