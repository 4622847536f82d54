"""Order-free comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal


def _value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_value(v) for v in row) for row in rows)


def diff(actual, expected, limit: int = 5) -> str:
    a, e = normalize(actual), normalize(expected)
    only_a = list((a - e).elements())[:limit]
    only_e = list((e - a).elements())[:limit]
    return f"only in Spark ({sum((a - e).values())}): {only_a}\nonly in reference ({sum((e - a).values())}): {only_e}"


def same(actual, expected) -> bool:
    return normalize(actual) == normalize(expected)


TABLES = (
    "product_catalog",
    "store_expenses",
    "pos_sales_raw",
    "pos_export_lines",
    "pos_basket_lines",
    "product_cost_history",
    "product_catalog_next",
)


def duckdb_rows(folder: str, sql: str, tables=TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()
