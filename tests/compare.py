"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "owned_games", "play_sessions", "library_payloads", "app_details", "chart_snapshots",
    "recommend_requests", "player_factors", "app_factors",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, 6)
    if isinstance(v, (np.floating,)):
        return round(float(v) + 0.0, 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def normalise(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def compare(df, tables_dir: str, sql: str, rel_tol: float = 1e-6) -> str | None:
    """None when equal; otherwise a short description of the first difference."""
    cols, srows = spark_rows(df)
    ecols, eraw = run_sql(tables_dir, sql)
    if sorted(ecols) != sorted(cols):
        return f"columns differ: spark {cols} vs sql {ecols}"
    pick = [ecols.index(c) for c in cols]
    erows = [tuple(r[i] for i in pick) for r in eraw]
    if len(erows) != len(srows):
        return f"row count: spark {len(srows)} vs sql {len(erows)}"
    a, b = normalise(srows), normalise(erows)
    for x, y in zip(a, b):
        if not _close(x, y, rel_tol):
            return f"first differing row: spark {x} vs sql {y}"
    return None


def _close(x, y, tol) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=tol, abs_tol=1e-6):
                return False
        elif isinstance(u, tuple) and isinstance(v, tuple):
            if not _close(u, v, tol):
                return False
        elif u != v:
            return False
    return True
