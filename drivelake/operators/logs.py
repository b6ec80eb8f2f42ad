"""Direct lookups in the CAN and GPS logs.

Parameters become literal values in the plan, never query text, so they cannot change
the query; vehicle and time bounds reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG_TABLES = ("gps_log", "can_log")
MAX_LIMIT = 10_000


def _bound(value: datetime | str | None):
    return None if value is None or value == "" else F.lit(value).cast("timestamp_ntz")


def filter_logs(log: DataFrame, vehicle_id: str | None = None,
                start: datetime | str | None = None, end: datetime | str | None = None) -> DataFrame:
    """Rows of a log for one vehicle within an inclusive time range.

    A NULL or empty ``vehicle_id`` disables the vehicle filter (rows with a NULL vehicle
    never match one); a NULL bound disables that bound. Filters combine with AND.
    """
    out = log
    if vehicle_id:
        out = out.where(F.col("vehicle_id") == F.lit(vehicle_id))
    lo, hi = _bound(start), _bound(end)
    if lo is not None:
        out = out.where(F.col("ts") >= lo)
    if hi is not None:
        out = out.where(F.col("ts") <= hi)
    return out


def query_logs(logs: dict[str, DataFrame], table: str = "gps_log", vehicle_id: str | None = None,
               start: datetime | str | None = "2024-03-15 00:00:00",
               end: datetime | str | None = "2024-04-03 00:00:00", limit: int = 100) -> DataFrame:
    """The earliest ``limit`` rows of a log after :func:`filter_logs`.

    Ordered by ``ts`` with ties broken by the remaining columns ascending, NULLs last;
    planned as a top-N (``TakeOrderedAndProject``), never a full sort.
    """
    if table not in LOG_TABLES:
        raise ValueError(f"unknown table {table!r}; expected one of {LOG_TABLES}")
    if not isinstance(limit, int) or not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be 1 to {MAX_LIMIT}, got {limit!r}")
    df = filter_logs(logs[table], vehicle_id, start, end)
    order = [F.asc_nulls_last(c) for c in df.columns if c == "ts"] + \
            [F.asc_nulls_last(c) for c in df.columns if c != "ts"]
    return df.orderBy(*order).limit(limit)
