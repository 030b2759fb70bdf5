"""Helpers that run expected-result SQL in DuckDB and compare results with Spark's."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "gifts", "organizations", "upload_files", "upload_lines", "campaign_plans",
    "holidays", "festival_months",
]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and hasattr(v, "year") and not isinstance(v, pd.Timestamp):
        try:
            import datetime as dt

            if isinstance(v, dt.datetime):
                return v.replace(tzinfo=None)
        except Exception:
            pass
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b)
        )
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str], rel=1e-6, abs_=1e-6):
    """Spark result equals ``expected`` as a multiset of rows, matched on ``key``,
    with numbers compared within tolerance."""
    got = spark_df.toPandas()
    columns = list(expected.columns)
    assert list(got.columns) == columns, (list(got.columns), columns)
    def order(r):
        return tuple(str(r[columns.index(k)]) for k in key) + tuple(str(v) for v in r)

    g = sorted(rows_of(got, columns), key=order)
    e = sorted(rows_of(expected, columns), key=order)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for rg, re_ in zip(g, e):
        for c, a, b in zip(columns, rg, re_):
            assert _close(a, b, rel, abs_), f"column {c}: {a!r} != {b!r} in row {rg} vs {re_}"
