"""Compare a Spark job's result with its reference SQL run by DuckDB over
the same Parquet tables."""

from __future__ import annotations

import collections
import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("observations_wide", "indicator_facts", "fact_changes", "city_points",
          "country_population", "governed_facts", "memberships", "region_grants",
          "keyring", "access_log", "stage_runs")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.to_pydatetime()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (1, f"{float(v):.6e}")
                 for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _micros(s: pd.Series) -> list:
    if getattr(s.dt, "tz", None) is not None:
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    na = s.isna().tolist()
    vals = s.astype("datetime64[us]").astype("int64").tolist()
    return [None if n else f"t{v}" for v, n in zip(vals, na)]


def _canon_column(s: pd.Series) -> list:
    if pd.api.types.is_datetime64_any_dtype(s):
        return _micros(s)
    if pd.api.types.is_float_dtype(s):
        return [None if v != v else f"{v:.9g}" for v in s.tolist()]
    first = next((v for v in s.tolist() if v is not None and v is not pd.NA), None)
    if isinstance(first, (datetime.date, datetime.datetime)):
        return _micros(pd.to_datetime(s))
    out = []
    for v in s.tolist():
        v = _norm_value(v)
        if isinstance(v, float):
            v = f"{v:.9g}"
        out.append(v)
    return out


def _canon(df: pd.DataFrame) -> collections.Counter:
    cols = [_canon_column(df[c]) for c in df.columns]
    return collections.Counter(zip(*cols)) if cols else collections.Counter()


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9):
    """Same columns, same multiset of rows (floats within `rel`)."""
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if _canon(got) == _canon(want):
        return
    cols = list(got.columns)
    g = sorted(_rows(got, cols), key=_key)
    w = sorted(_rows(want, cols), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row mismatch:\n spark {a}\n duck  {b}"
