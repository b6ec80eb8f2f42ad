"""Driving segments: GPS rows of kept windows with window features and CAN statistics.

A segment (chunk) is identified by its series keys and ``chunk_id``; its logical file
name is ``chunk_<chunk_id>.parquet``. All chunks live in one dataset rather than one file
per chunk, which would be half a million files per vehicle-year.

Plan: per-series bounds (broadcast), per-window GPS features and per-window CAN
statistics are aggregates; the only join touching raw GPS rows is an equi-join on
``(keys, window_idx)``, whose keys hold at most one window of rows each, so no key can
dominate a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelake import schemas
from drivelake.functions.numbers import nan_to_null
from drivelake.operators import signals as sig
from drivelake.operators import windows as win

SEGMENT_COLUMNS = ["ts", "vehicle_id", "lat", "lon", "speed", "heading", "sec", "chunk_id",
                   "chunk_file", "window_start", "speed_mean", "speed_std", "lat_range",
                   "lon_range", "can_stats"]
WIDE_STAT_COLUMNS = [f"can_{s}_{st}" for s in schemas.WIDE_SIGNALS for st in schemas.SIGNAL_STATS]
WIDE_COLUMNS = ["ts", "vehicle_id", "lat", "lon", "speed", "heading", "sec", "chunk_file",
                "speed_mean", "speed_std", "lat_range", "lon_range", *WIDE_STAT_COLUMNS]


def chunk_file(chunk_id) -> F.Column:
    """Logical file name of a chunk: ``chunk_<id>.parquet``."""
    return F.format_string("chunk_%d.parquet", chunk_id)


def _segment_parts(gps: DataFrame, can: DataFrame, length: int, keys: Sequence[str]):
    windows, rows, bounds, k = win.kept_windows(gps, length, keys)
    stats = sig.window_signal_stats(can, windows, bounds, k, length)
    return windows, rows, stats, k


def build_segments(gps: DataFrame, can: DataFrame, length: int = win.WINDOW_SECONDS,
                   keys: Sequence[str] = win.DEFAULT_KEYS) -> DataFrame:
    """One row per GPS row of a kept window, with features and a ``can_stats`` map.

    ``can_stats`` maps each exact signal name seen in the window to its mean, sample std,
    max and min, and is empty when the window has no CAN rows. ``keys=()`` segments one
    pooled series, as a single-vehicle logger would.
    """
    windows, rows, stats, k = _segment_parts(gps, can, length, keys)
    per_window = (windows.join(sig.stats_map(stats, k), [*k, "window_idx"], "left")
                  .withColumn("can_stats", F.coalesce("can_stats", sig.empty_stats_map()))
                  .drop("n_rows"))
    out = rows.drop("s0", "s1", "complete", "window_start").join(per_window, [*k, "window_idx"])
    return out.withColumn("chunk_file", chunk_file(F.col("chunk_id"))).select(*SEGMENT_COLUMNS)


def build_segments_pooled(gps: DataFrame, can: DataFrame,
                          length: int = win.WINDOW_SECONDS) -> DataFrame:
    """:func:`build_segments` over one series of all rows; each row keeps its vehicle."""
    return build_segments(gps, can, length, keys=())


def segment_rows_wide(gps: DataFrame, can: DataFrame, length: int = win.WINDOW_SECONDS,
                      keys: Sequence[str] = win.DEFAULT_KEYS,
                      signals: Sequence[str] = schemas.WIDE_SIGNALS) -> DataFrame:
    """Segments in the stored wide layout: ``can_<signal>_<stat>`` columns, no map."""
    windows, rows, stats, k = _segment_parts(gps, can, length, keys)
    wide = sig.pivot_columns(stats, k, signals)
    per_window = windows.join(wide, [*k, "window_idx"], "left").drop("n_rows")
    out = rows.drop("s0", "s1", "complete", "window_start").join(per_window, [*k, "window_idx"])
    cols = [f"can_{s}_{st}" for s in signals for st in schemas.SIGNAL_STATS]
    out = out.withColumn("chunk_file", chunk_file(F.col("chunk_id")))
    return out.select(*WIDE_COLUMNS[:12], *cols)


def clustered(df: DataFrame, keys: Sequence[str] = ("vehicle_id",)) -> DataFrame:
    """Segment rows in the order in which they are stored.

    Each chunk's rows sit together in few files, so a chunk lookup reads little.
    """
    return df.repartitionByRange(*keys, "chunk_file").sortWithinPartitions(*keys, "chunk_file", "ts")


def write_segments(df: DataFrame, path: str, keys: Sequence[str] = ("vehicle_id",)) -> None:
    """Write segments as one dataset to a path of their own, replacing any earlier one entirely.

    A rerun writes the same rows, so stale chunks of an earlier, longer run cannot survive.
    Replace a warehouse's table with :func:`clustered` rows instead, so that readers keep the old
    ones meanwhile.
    """
    clustered(df, keys).write.mode("overwrite").parquet(path)


def segment_heading_change(gps: DataFrame, length: int = win.WINDOW_SECONDS,
                           keys: Sequence[str] = win.DEFAULT_KEYS) -> DataFrame:
    """Per kept window: total absolute heading change between consecutive fixes.

    A turn-intensity feature: each step is the smaller arc between two headings, so
    359 to 1 degrees counts 2. Fixes are ordered by time (ties by heading); fixes without
    a heading are skipped. The ordering window is one segment, so its size is bounded by
    the segment length and the logger rate.
    """
    windows, rows, _, k = win.kept_windows(gps, length, keys)
    h = nan_to_null("heading")
    steps = rows.where(h.isNotNull()).select(*k, "window_idx", "ts", h.alias("h"))
    order = Window.partitionBy(*k, "window_idx").orderBy("ts", "h")
    diff = F.abs(F.col("h") - F.lag("h").over(order))
    arc = F.least(F.pmod(diff, F.lit(360.0)), F.lit(360.0) - F.pmod(diff, F.lit(360.0)))
    turns = (steps.withColumn("_arc", arc).groupBy(*k, "window_idx")
             .agg(F.sum("_arc").alias("heading_change"), F.count(F.lit(1)).alias("n_headings")))
    out = windows.join(turns, [*k, "window_idx"], "left")
    return out.select(*[c for c in k if c != win.POOL_KEY], "chunk_id", "window_start",
                      F.coalesce("n_headings", F.lit(0)).alias("n_headings"),
                      F.coalesce("heading_change", F.lit(0.0)).alias("heading_change"))
