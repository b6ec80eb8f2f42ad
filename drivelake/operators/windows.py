"""GPS-driven tumbling windows per vehicle.

A vehicle's windows are ``[s0 + L*w, s0 + L*w + L)``, anchored at its first GPS second
``s0``. A window is kept when it holds a GPS row and ends no later than the vehicle's last
GPS second ``s1``, so the window holding the last sample is always dropped. Kept windows
are numbered 0, 1, ... per vehicle in time order (``chunk_id``), skipping empty windows.

``keys`` names the columns that tell series apart; ``()`` pools every row into one series
(NULL keys included). With keys, rows whose key is NULL are ignored.

Scale: the anchor table has one row per vehicle and is broadcast under a size check. Only
the per-window table (at most one row per vehicle-minute) is sorted for numbering, never
the raw rows, so a vehicle holding a third of all rows costs one bounded sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelake.functions.numbers import nan_to_null
from drivelake.functions.timecols import epoch_seconds
from drivelake.operators.joins import join_small

DEFAULT_KEYS = ("vehicle_id",)
#: Segment length in seconds.
WINDOW_SECONDS = 60
POOL_KEY = "_series"


def series_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Rows of ``df`` that belong to a series, and the key columns naming the series.

    With no keys every row joins one pooled series under a constant key column.
    """
    keys = list(keys)
    if not keys:
        return df.withColumn(POOL_KEY, F.lit(0)), [POOL_KEY]
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond), keys


def with_sec(df: DataFrame) -> DataFrame:
    """Add ``sec``, the floored epoch second of ``ts``."""
    return df.withColumn("sec", epoch_seconds("ts"))


def time_bounds(gps: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per series: ``s0``/``s1`` (first and last GPS second), first/last ``ts``, fix count."""
    rows, k = series_keys(with_sec(gps), keys)
    return rows.groupBy(*k).agg(
        F.min("sec").alias("s0"), F.max("sec").alias("s1"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_fixes"))


def gps_time_bounds(gps: DataFrame) -> DataFrame:
    """First and last GPS second of every vehicle: the anchor of its windows."""
    return time_bounds(gps, DEFAULT_KEYS).select(
        "vehicle_id", "s0", "s1", "first_ts", "last_ts", "n_fixes")


def _place(rows: DataFrame, bounds: DataFrame, k: list[str], length: int) -> DataFrame:
    w = F.expr(f"(sec - s0) div {int(length)}")
    return (join_small(rows, bounds, k)
            .withColumn("window_idx", w)
            .withColumn("window_start", F.col("s0") + F.col("window_idx") * F.lit(length))
            .withColumn("complete", F.col("window_start") + F.lit(length) <= F.col("s1")))


def windowed_gps(gps: DataFrame, length: int = WINDOW_SECONDS,
                 keys: Sequence[str] = DEFAULT_KEYS) -> tuple[DataFrame, DataFrame, list[str]]:
    """GPS rows with ``sec``, ``window_idx``, ``window_start`` and ``complete``.

    Returns the rows, the per-series bounds and the key columns in use.
    """
    rows, k = series_keys(with_sec(gps), keys)
    bounds = rows.groupBy(*k).agg(F.min("sec").alias("s0"), F.max("sec").alias("s1"))
    return _place(rows, bounds, k, length), bounds, k


def assign_windows(gps: DataFrame, length: int = WINDOW_SECONDS) -> DataFrame:
    """Every GPS fix of a known vehicle with its window; incomplete windows included."""
    rows, _, _ = windowed_gps(gps, length, DEFAULT_KEYS)
    return rows.select("vehicle_id", "ts", "sec", "window_idx", "window_start", "complete")


def kept_windows(gps: DataFrame, length: int = WINDOW_SECONDS,
                 keys: Sequence[str] = DEFAULT_KEYS) -> tuple[DataFrame, DataFrame, DataFrame, list[str]]:
    """One row per kept window with its GPS features and dense ``chunk_id``.

    Columns: keys, ``window_idx``, ``window_start``, ``chunk_id``, ``n_rows``,
    ``speed_mean``, ``speed_std`` (sample; NULL under two values), ``lat_range`` and
    ``lon_range`` (max minus min; the antimeridian is ignored). NaN counts as NULL.
    Returns the windows, the windowed GPS rows, the bounds and the key columns.
    """
    rows, bounds, k = windowed_gps(gps, length, keys)
    complete = rows.where("complete")
    speed = nan_to_null("speed")
    lat, lon = nan_to_null("lat"), nan_to_null("lon")
    windows = complete.groupBy(*k, "window_idx", "window_start").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(speed).alias("speed_mean"),
        F.stddev_samp(speed).alias("speed_std"),
        (F.max(lat) - F.min(lat)).alias("lat_range"),
        (F.max(lon) - F.min(lon)).alias("lon_range"))
    order = Window.partitionBy(*k).orderBy("window_idx")
    windows = windows.withColumn("chunk_id", (F.row_number().over(order) - 1).cast("int"))
    return windows, complete, bounds, k


def complete_windows(gps: DataFrame, length: int = WINDOW_SECONDS) -> DataFrame:
    """Kept windows of every vehicle with their GPS row counts."""
    windows, _, _, _ = kept_windows(gps, length)
    return windows.select("vehicle_id", "window_idx", "window_start", "n_rows")


def number_segments(gps: DataFrame, length: int = WINDOW_SECONDS) -> DataFrame:
    """Dense per-vehicle numbering of kept windows in time order."""
    windows, _, _, _ = kept_windows(gps, length)
    return windows.select("vehicle_id", "chunk_id", "window_idx", "window_start")


def gps_window_features(gps: DataFrame, length: int = WINDOW_SECONDS) -> DataFrame:
    """Speed mean and spread and position ranges per kept window."""
    windows, _, _, _ = kept_windows(gps, length)
    return windows.select("vehicle_id", "chunk_id", "window_start", "n_rows", "speed_mean",
                          "speed_std", "lat_range", "lon_range")
