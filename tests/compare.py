"""Compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("ga_events", "ga_users", "sort_exposures", "product_catalog")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    return [tuple(_norm(v) for v in r) for r in res.fetchall()], [d[0] for d in res.description]


def assert_same(spark_df, con, sql, ordered=False):
    s_rows = rows_of_spark(spark_df)
    d_rows, d_cols = rows_of_duck(con, sql)
    assert list(spark_df.columns) == d_cols, (spark_df.columns, d_cols)
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} rows from Spark, {len(d_rows)} from SQL"
    for a, b in zip(s_rows, d_rows):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (a, b)
            else:
                assert x == y, (a, b)
