"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb


def duck_connection(data_dir: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6):
    return collections.Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql: str, digits: int = 6) -> int:
    """Assert equal multisets of rows and equal column names; returns the
    row count."""
    got_rows = spark_df.collect()
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want_rows = cur.fetchall()
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    got, want = normalise(got_rows, digits), normalise(want_rows, digits)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(f"{len(got_rows)} vs {len(want_rows)} rows; "
                             f"only in Spark: {extra}; only in SQL: {missing}")
    return len(got_rows)
