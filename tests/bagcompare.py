"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, sql: str, tables_dir: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(sql, tables_dir)
    got_cols = df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = bag(tuple(r) for r in df.collect())
    exp = bag(expected)
    if got == exp:
        return True, f"{sum(got.values())} rows"
    extra = list((got - exp).items())[:3]
    missing = list((exp - got).items())[:3]
    return False, f"got {sum(got.values())} vs {sum(exp.values())}; extra {extra}; missing {missing}"
