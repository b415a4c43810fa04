"""Helpers that run a query on Spark and its SQL statement on DuckDB and compare results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("shipment_lines", "weekly_uploads", "forecast_requests", "run_events", "holiday_calendar", "warehouse_capacity")


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if getattr(v, "ndim", 0) == 0 and hasattr(v, "item") and not isinstance(v, (list, dict, str)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if seq and isinstance(seq[0], tuple) and len(seq[0]) == 2:
            return tuple(sorted((k, _norm(x)) for k, x in seq))
        return tuple(_norm(x) for x in seq)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b and a.time() == dt.time(0)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return _close(b, a)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in frame[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare_frames(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame) -> list[str]:
    """Differences between two results (same columns, any row order); empty when equal."""
    problems = []
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in sql_pdf.columns]
    if missing:
        return [f"SQL result lacks columns {missing}"]
    a, b = rows_of(spark_pdf, cols), rows_of(sql_pdf, cols)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} sql {len(b)}")
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"row {i} differs: spark {x} sql {y}")
            if len(problems) > 5:
                break
    return problems
