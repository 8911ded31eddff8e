"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "agencies", "routes", "directions", "stops", "vehicles", "vehicles_validation", "vehicle_locations",
    "network_feed", "location_feed",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, root: str, sql: str, digits: int = 6) -> int:
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, b = normalise(got, digits), normalise(expected, digits)
    if a != b:
        sa, sb = set(a), set(b)
        extra = [r for r in a if r not in sb][:5]
        missing = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} vs duckdb {len(b)}; extra {extra}; missing {missing}"
        )
    return len(a)
