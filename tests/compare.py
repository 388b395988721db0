"""Comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_sql: str, con, rel: float = 1e-6, key_cols: list[str] | None = None):
    """Spark rows equal DuckDB rows as multisets; columns compared by name."""
    got = spark_df.toPandas()
    want = con.execute(duck_sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if key_cols:
        idx = [list(got.columns).index(k) for k in key_cols]
        gk = {tuple(r[i] for i in idx): r for r in g}
        wk = {tuple(r[i] for i in idx): r for r in w}
        assert set(gk) == set(wk), sorted(set(gk) ^ set(wk), key=repr)[:5]
        for k, r in wk.items():
            assert all(close(x, y, rel) for x, y in zip(gk[k], r)), (k, gk[k], r)
        return
    g.sort(key=_sort_key)
    w.sort(key=_sort_key)
    for a, b in zip(g, w):
        assert all(close(x, y, rel) for x, y in zip(a, b)), (a, b)
