"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 9)) if v != v.to_integral() else ("num", int(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", v)
    if isinstance(v, (list, tuple)):
        return ("list", tuple(normalize(x) for x in v))
    if v is None:
        return ("null",)
    return ("str", str(v))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, sql: str, root: str) -> int:
    """Assert equal columns and equal rows as multisets; return the row count."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, root)
    assert s_cols == d_cols, (s_cols, d_cols)
    key = repr
    s_norm = sorted((tuple(normalize(v) for v in r) for r in s_rows), key=key)
    d_norm = sorted((tuple(normalize(v) for v in r) for r in d_rows), key=key)
    if s_norm != d_norm:
        s_set, d_set = set(s_norm), set(d_norm)
        only_s = [r for r in s_norm if r not in d_set][:5]
        only_d = [r for r in d_norm if r not in s_set][:5]
        raise AssertionError(
            f"{len(s_norm)} Spark rows vs {len(d_norm)} SQL rows\n"
            f"only in Spark: {only_s}\nonly in SQL: {only_d}")
    return len(s_norm)
