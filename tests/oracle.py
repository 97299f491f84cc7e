"""Compare a Spark result with the same query stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_matches(df, sql: str, data_dir: str, columns: list[str] | None = None):
    cols, expected = duckdb_rows(sql, data_dir)
    columns = columns or df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]
    idx = [cols.index(c) for c in columns]
    exp = [tuple(_norm(row[i]) for i in idx) for row in expected]
    got.sort(key=_key)
    exp.sort(key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"\n spark : {g}\n duckdb: {e}"
    return len(got)
