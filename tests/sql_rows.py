"""Comparing a query's rows with those of its reference SQL in DuckDB."""

from __future__ import annotations

import decimal
import glob
import math
import os


def duck(sf_dir: str):
    """DuckDB connection with every table of ``sf_dir`` as a view under its own name."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(f"{sf_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """Comparable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=_key)


def assert_same_as_sql(df, con, sql):
    cols, want = rows_of_sql(con, sql)
    assert df.columns == cols
    got = rows_of_spark(df)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(f"spark={len(got)} sql={len(want)} "
                             f"spark-only={[r for r in got if r not in ws][:3]} "
                             f"sql-only={[r for r in want if r not in gs][:3]}")
