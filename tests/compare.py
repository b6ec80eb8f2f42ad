"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa

TABLES = ("recordings", "can_csv_lines", "gps_csv_lines", "can_log", "gps_log", "segment_rows",
          "segment_index", "search_log")


def data_dir(scale: str) -> str:
    """Folder of one test scale (``sf0.001``, ``sf0.01``, ``odd`` ...) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duckdb_table(folder: str, sql: str) -> pa.Table:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _norm(v):
    """Comparable form of a cell; NULL stays None and NaN stays NaN."""
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        items = [_norm(x) for x in v]
        # Maps arrive as (key, value) tuples in any order.
        return tuple(sorted(items, key=lambda e: e[0]) if v and isinstance(v[0], tuple) else items)
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x)) if not isinstance(x, (int, float)) else (1, f"{x:.6e}")
                 for x in row)


def rows_of(table: pa.Table, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in table.select(columns).to_pylist()]


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare_tables(got: pa.Table, want: pa.Table, rel: float = 1e-9,
                   abs_: float = 1e-9) -> list[str]:
    """Differences between two results as text; an empty list means they agree."""
    cols = got.column_names
    missing = [c for c in cols if c not in want.column_names]
    if missing:
        return [f"columns missing in oracle: {missing}"]
    a = sorted(rows_of(got, cols), key=_key)
    b = sorted(rows_of(want, cols), key=_key)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs oracle {len(b)}"]
    problems = []
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != oracle {rb}")
            if len(problems) >= 5:
                break
    return problems
