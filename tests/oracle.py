"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v.is_integer() and abs(v) < 2**63:
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Assert equal rows (as multisets, columns by position); return the count."""
    left = spark_df.toPandas()
    right = duck_frame(tables_dir, sql)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    lr, rr = _rows(left), _rows(right)
    assert len(lr) == len(rr), f"row counts differ: spark {len(lr)} vs sql {len(rr)}"
    for i, (a, b) in enumerate(zip(lr, rr)):
        assert all(_close(x, y, rel, abs_) for x, y in zip(a, b)), f"row {i} differs:\n spark {a}\n sql   {b}"
    return len(lr)
