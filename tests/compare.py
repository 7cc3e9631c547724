"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from souk.sources.tables import RAW_TABLES


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v) is True:
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist"):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None
                         for x in rec))
    return out


def _close(a, b, rel=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_matches(spark_df, root: str, sql: str, key: list[str] | None = None) -> int:
    """Assert the Spark result equals the DuckDB result as a multiset of rows."""
    got = spark_df.toPandas()
    want = duckdb_frame(root, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g = _rows(got, cols)
    w = _rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    sort_key = (lambda r: tuple((x is None, str(x)) for x in r))
    if key:
        idx = [cols.index(k) for k in key]
        sort_key = (lambda r: tuple((r[i] is None, str(r[i])) for i in idx))
    g.sort(key=sort_key)
    w.sort(key=sort_key)
    for a, b in zip(g, w):
        assert all(_close(x, y) for x, y in zip(a, b)), f"\n spark: {a}\n duckdb: {b}"
    return len(g)
