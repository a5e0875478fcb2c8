"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("card_transactions", "decision_ledger", "payment_requests")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _same(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and \
            not (isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime)):
        return str(a)[:10] == str(b)[:10]
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return str(a) == str(b)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None,
                     rel: float = 1e-9) -> None:
    """Same column names, same row count, and equal values row by row.

    Rows are matched by ``key`` when given, otherwise both sides are sorted by
    every column.
    """
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    order = key or cols
    g = got.sort_values(order, na_position="first").reset_index(drop=True)
    e = expected.sort_values(order, na_position="first").reset_index(drop=True)
    bad = []
    for i in range(len(g)):
        for c in cols:
            if not _same(g.at[i, c], e.at[i, c], rel):
                bad.append((i, c, g.at[i, c], e.at[i, c]))
    assert not bad, bad[:10]
