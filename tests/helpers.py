"""Comparison helpers: run reference SQL in DuckDB over the same Parquet
tables and compare with a Spark result, row by row on a key."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _eq(a, b, rtol, atol) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a) and b is None):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, (list, tuple, np.ndarray)):
        if not isinstance(b, (list, tuple, np.ndarray)) or len(a) != len(b):
            return False
        return all(_eq(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, dict):
        return isinstance(b, dict) and a.keys() == b.keys() and all(_eq(a[k], b[k], rtol, atol) for k in a)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        if a is None or b is None:
            return False
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rtol, abs_tol=atol)
    if pd.isna(a) if not isinstance(a, (list, dict)) else False:
        return b is None or (not isinstance(b, (list, dict)) and pd.isna(b))
    return a == b


def _norm(v):
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    return v


def assert_frames_match(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, key: list[str],
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(spark_pdf.columns) == list(ref_pdf.columns), (list(spark_pdf.columns), list(ref_pdf.columns))
    assert len(spark_pdf) == len(ref_pdf), (len(spark_pdf), len(ref_pdf))
    s = spark_pdf.sort_values(key, na_position="first").reset_index(drop=True)
    r = ref_pdf.sort_values(key, na_position="first").reset_index(drop=True)
    bad = []
    for col in s.columns:
        for i, (a, b) in enumerate(zip(s[col].tolist(), r[col].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None and b is None:
                continue
            if not _eq(a, b, rtol, atol):
                bad.append((col, i, a, b))
                if len(bad) > 10:
                    break
    assert not bad, bad[:10]


def assert_matches_sql(df, root: str, sql: str, key: list[str], rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert_frames_match(df.toPandas(), duckdb_frame(root, sql), key, rtol, atol)
