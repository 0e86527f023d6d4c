"""Compare a Spark result with the same question asked of DuckDB."""

import math
import os

import duckdb
import pandas as pd

TABLES = ("game_sales", "books", "readers", "book_ratings", "rating_events", "feed_lines", "seed_books")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if isinstance(v, (list, tuple)):
        return (1, tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return (1, v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat())
    return (1, v)


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, folder: str, sql: str):
    """Assert the Spark DataFrame equals the DuckDB SQL result as a multiset of rows."""
    got = spark_df.toPandas()
    exp = duck(folder).execute(sql).df()
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    g, e = rows_of(got, got.columns), rows_of(exp, exp.columns)
    assert len(g) == len(e), (len(g), len(e))
    diff = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diff, diff[:5]
    return len(g)
