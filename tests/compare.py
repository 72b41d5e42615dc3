"""Comparison of job results with expected SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("survey_2015", "survey_2019", "health", "profile", "gdp_wide", "places", "posts",
          "lexicon", "post_ratings", "country_deliveries")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None
                         for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if type(a).__name__ != type(b).__name__ else a == b
    return a == b


def assert_matches(spark_df, expected: pd.DataFrame, keys=None, rel=1e-9, abs_=1e-9):
    """Same columns, same rows (as bags), floats equal within a tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g = rows_of(got, cols)
    e = rows_of(expected, cols)
    assert len(g) == len(e), f"{len(g)} rows against {len(e)} expected"
    idx = [cols.index(k) for k in keys or ()]

    def sort(r):
        return _sort_key(tuple(r[i] for i in idx)) + _sort_key(r)
    g.sort(key=sort)
    e.sort(key=sort)
    for a, b in zip(g, e):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel, abs_), f"column {c}: {x!r} against {y!r}\n{a}\n{b}"
