"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import duckdb

TABLES = ["curve_messages", "power_curve_days", "voltage_curve_days", "current_curve_days",
          "measure_points", "point_sites", "cell_store", "bulk_cells"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    out = Counter()
    for row in rel.fetchall():
        out[tuple(norm(row[i]) for i in idx)] += 1
    return out


def _without_floats(row):
    return tuple(None if isinstance(x, float) else x for x in row)


def _close(a, b, rel=1e-9):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _tolerant(only_a: Counter, only_b: Counter):
    """Pair leftover rows that differ only in float rounding."""
    pool = defaultdict(list)
    for row, n in only_b.items():
        pool[_without_floats(row)].extend([row] * n)
    rest_a = Counter()
    for row, n in only_a.items():
        for _ in range(n):
            cands = pool.get(_without_floats(row), [])
            hit = next((i for i, c in enumerate(cands) if _close(row, c)), None)
            if hit is None:
                rest_a[row] += 1
            else:
                cands.pop(hit)
    rest_b = Counter()
    for rows in pool.values():
        for row in rows:
            rest_b[row] += 1
    return rest_a, rest_b


def diff(df, con, sql, columns=None, limit=5):
    """Rows only in Spark and rows only in DuckDB (empty lists when equal), and both row counts."""
    columns = columns or df.columns
    a = spark_rows(df, columns)
    b = duck_rows(con, sql, columns)
    only_a, only_b = _tolerant(a - b, b - a)
    return list(only_a.items())[:limit], list(only_b.items())[:limit], sum(a.values()), sum(b.values())
