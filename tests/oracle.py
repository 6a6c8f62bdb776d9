"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["purchases", "customers", "articles", "images", "model_scores"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 5) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-6, abs_: float = 1e-9) -> int:
    """Assert equal multisets of rows (floats within tolerance); return the row count."""
    left = spark_df.toPandas()
    right = duckdb_result(sql, data_dir)
    cols = list(left.columns)
    assert sorted(cols) == sorted(right.columns), (cols, list(right.columns))
    lrows = sorted(_rows(left, cols), key=_sort_key)
    rrows = sorted(_rows(right, cols), key=_sort_key)
    assert len(lrows) == len(rrows), f"row counts differ: spark {len(lrows)} vs sql {len(rrows)}"
    for i, (a, b) in enumerate(zip(lrows, rrows)):
        assert _close(a, b, rel, abs_), f"row {i} differs:\nspark {a}\nsql   {b}"
    return len(lrows)
