"""Comparison of a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of the folder, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None).astype(object)
        elif s.dtype == object:
            s = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
            s = s.map(_plain)
        out[c] = s
    return pd.DataFrame(out)


def _plain(v):
    import datetime as dt

    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if isinstance(v, dt.date):
        return int((dt.datetime(v.year, v.month, v.day) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    return v


def _sort_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, float(f"{v:.9g}"))
    if isinstance(v, (int, np.integer)):
        return (1, float(v))
    return (2, str(v))


def _same(a, b, rtol: float, atol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and pd.isna(a) and not math.isnan(a))
    if a is None or b is None or (a is pd.NA) or (b is pd.NA):
        return (a is None or a is pd.NA) and (b is None or b is pd.NA)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rtol, abs_tol=atol)
    del a_null
    return a == b


# A flag decided by comparing two columns may take either value when those agree within 1e-12.
TIE_FLAGS = {"ma_cross": ("ma_short_10", "ma_long_20")}


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, rtol: float = 1e-9, atol: float = 1e-9,
            max_report: int = 5) -> list[str]:
    """Differences between the two results (empty when equal as multisets of rows)."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    g = _normalise(got).astype(object).where(lambda d: d.notna(), None)
    w = _normalise(want).astype(object).where(lambda d: d.notna(), None)
    for frame in (g, w):
        for c in frame.columns:
            frame[c] = [None if (isinstance(v, float) and math.isnan(v) and False) else v for v in frame[c]]
    g_rows = sorted((tuple(r) for r in g.itertuples(index=False)), key=lambda r: tuple(_sort_key(v) for v in r))
    w_rows = sorted((tuple(r) for r in w.itertuples(index=False)), key=lambda r: tuple(_sort_key(v) for v in r))
    cols = list(got.columns)
    loose = {cols.index(f): (cols.index(x), cols.index(y)) for f, (x, y) in TIE_FLAGS.items()
             if f in cols and x in cols and y in cols}

    def tied(row, i):
        x, y = row[loose[i][0]], row[loose[i][1]]
        return x is not None and y is not None and math.isclose(x, y, rel_tol=1e-12, abs_tol=0.0)

    bad = 0
    for a, b in zip(g_rows, w_rows):
        if not all(_same(x, y, rtol, atol) or (i in loose and tied(a, i) and tied(b, i))
                   for i, (x, y) in enumerate(zip(a, b))):
            bad += 1
            if bad <= max_report:
                problems.append(f"row differs:\n  spark  {a}\n  duckdb {b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
