"""Compare a Spark result with SQL run by DuckDB over the same
parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def _norm_time(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]")
    return s


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rtol=1e-7, atol=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: got {len(got)} want {len(want)}"
    got = got.copy()
    want = want.copy()
    for c in got.columns:
        got[c] = _norm_time(got[c])
        want[c] = _norm_time(want[c])
    got = got.sort_values(keys).reset_index(drop=True)
    want = want.sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        g, w = got[c], want[c]
        gnull, wnull = g.isna().to_numpy(), w.isna().to_numpy()
        bad = np.flatnonzero(gnull != wnull)
        assert len(bad) == 0, f"{c}: null mismatch at {bad[:5]}: got {g.iloc[bad[:5]].tolist()} want {w.iloc[bad[:5]].tolist()}\n{got.iloc[bad[:3]]}\n{want.iloc[bad[:3]]}"
        m = ~gnull
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(w):
            gv = g[m].astype(float).to_numpy()
            wv = w[m].astype(float).to_numpy()
            close = np.isclose(gv, wv, rtol=rtol, atol=atol)
            idx = np.flatnonzero(~close)
            assert len(idx) == 0, f"{c}: {len(idx)} values differ, e.g. got {gv[idx[:5]]} want {wv[idx[:5]]}\n{got[m].iloc[idx[:3]]}"
        else:
            gv = g[m].to_numpy()
            wv = w[m].to_numpy()
            if pd.api.types.is_bool_dtype(g) or pd.api.types.is_bool_dtype(w):
                gv, wv = gv.astype(bool), wv.astype(bool)
            elif pd.api.types.is_numeric_dtype(g) and pd.api.types.is_numeric_dtype(w):
                gv, wv = gv.astype(np.int64), wv.astype(np.int64)
            idx = np.flatnonzero(gv != wv)
            assert len(idx) == 0, f"{c}: {len(idx)} values differ, e.g. got {gv[idx[:5]]} want {wv[idx[:5]]}"


def check_against_sql(df, base_dir: str, sql: str, keys: list[str], **tol):
    got = to_pandas(df)
    want = duck(base_dir, sql)
    assert_frames_match(got, want, keys, **tol)
    return got
