"""Comparison of a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pyarrow as pa

TABLES = ("deals", "lodgings", "stations", "milestones", "resident_files", "guest_cells")


def run_reference(sql: str, folder: str, silver: pa.Table) -> pd.DataFrame:
    con = duckdb.connect()
    con.register("silver", silver)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pd.notna(pdf[list(columns)]), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", round(x, 6) if isinstance(x, float) else x) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, and the same multiset of rows with floats equal to `rel`."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual, actual.columns), key=_key)
    e = sorted(rows_of(expected, expected.columns), key=_key)
    assert len(a) == len(e), (len(a), len(e))
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), (ra, re_)
