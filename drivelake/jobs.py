"""Ready-to-run jobs: each takes a session and a warehouse folder and returns a DataFrame.

The warehouse folder holds one ``<table>.parquet`` per stored table (recordings, the CSV
line tables, can_log, gps_log, segment_rows, segment_index, search_log). Jobs that write
a dataset write it to a fresh folder under the session's checkpoint folder and return
what they read back; jobs that update stored tables in place live in
:mod:`drivelake.operators.ingest` and :mod:`drivelake.plans` and take a
:class:`~drivelake.sources.warehouse.Warehouse`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivelake.operators import (approx, clocks, encoders, ingest, logs, patterns, quality, rolling, scenes, search,
                                 segments, signals, smoothing, stored, summaries, tiles, tracks, windows)
from drivelake.plans import index
from drivelake.session import scratch_path
from drivelake.sources.warehouse import Warehouse


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# Ingestion views (read-only) -------------------------------------------------------

def csv_row_ordinals(spark: SparkSession, root: str) -> DataFrame:
    """Row position of every data line of every uploaded CSV recording."""
    w = _wh(spark, root)
    return ingest.csv_row_ordinals(w.read("can_csv_lines"), w.read("gps_csv_lines"))


def stamp_rows(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle and timestamp of every CSV data row."""
    w = _wh(spark, root)
    return ingest.stamp_rows(w.read("recordings"), w.read("can_csv_lines"), w.read("gps_csv_lines"))


def resolve_gps_columns(spark: SparkSession, root: str) -> DataFrame:
    """Header spelling chosen per GPS recording and target."""
    w = _wh(spark, root)
    return ingest.resolve_gps_columns(w.read("recordings"), w.read("gps_csv_lines"))


def zero_fill_cells(spark: SparkSession, root: str) -> DataFrame:
    """Numeric GPS cells per data row, missing values as 0.0."""
    w = _wh(spark, root)
    return ingest.zero_fill_cells(w.read("recordings"), w.read("gps_csv_lines"))


def unpivot_can_signals(spark: SparkSession, root: str) -> DataFrame:
    """Long (signal, value) rows of every accepted CAN recording."""
    w = _wh(spark, root)
    return ingest.unpivot_can_signals(w.read("recordings"), w.read("can_csv_lines"))


def validate_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Load status of every uploaded recording."""
    w = _wh(spark, root)
    return ingest.validate_recordings(w.read("recordings"), w.read("can_csv_lines"), w.read("gps_csv_lines"))


def recording_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Recordings of one vehicle and kind whose stamped spans overlap."""
    w = _wh(spark, root)
    return ingest.recording_overlaps(w.read("recordings"), w.read("can_csv_lines"), w.read("gps_csv_lines"))


# Windows and segment features --------------------------------------------------------

def gps_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    return windows.gps_time_bounds(_wh(spark, root).read("gps_log"))


def assign_windows(spark: SparkSession, root: str) -> DataFrame:
    return windows.assign_windows(_wh(spark, root).read("gps_log"))


def complete_windows(spark: SparkSession, root: str) -> DataFrame:
    return windows.complete_windows(_wh(spark, root).read("gps_log"))


def number_segments(spark: SparkSession, root: str) -> DataFrame:
    return windows.number_segments(_wh(spark, root).read("gps_log"))


def gps_window_features(spark: SparkSession, root: str) -> DataFrame:
    return windows.gps_window_features(_wh(spark, root).read("gps_log"))


def align_can_to_windows(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return signals.align_can_to_windows(w.read("gps_log"), w.read("can_log"))


def signal_stats(spark: SparkSession, root: str) -> DataFrame:
    return signals.signal_stats(_wh(spark, root).read("can_log"))


def signal_stats_in_range(spark: SparkSession, root: str) -> DataFrame:
    return signals.signal_stats_in_range(_wh(spark, root).read("can_log"))


def pivot_signal_stats(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return signals.pivot_signal_stats(w.read("gps_log"), w.read("can_log"))


def segment_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Oscillation of each CAN signal per kept segment and frequency."""
    w = _wh(spark, root)
    return signals.segment_spectrum(w.read("gps_log"), w.read("can_log"))


def signal_outliers(spark: SparkSession, root: str) -> DataFrame:
    """CAN readings more than three standard deviations from their segment mean."""
    w = _wh(spark, root)
    return signals.signal_outliers(w.read("gps_log"), w.read("can_log"))


def signal_minute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute CAN statistics per vehicle and signal (batch)."""
    return signals.signal_minute_rollup(_wh(spark, root).read("can_log"))


def segment_heading_change(spark: SparkSession, root: str) -> DataFrame:
    """Turn intensity of every segment: total absolute heading change."""
    return segments.segment_heading_change(_wh(spark, root).read("gps_log"))


def build_segments(spark: SparkSession, root: str) -> DataFrame:
    """Segments of every vehicle, written as one dataset and read back."""
    w = _wh(spark, root)
    out = scratch_path(spark, "segments")
    segments.write_segments(segments.build_segments(w.read("gps_log"), w.read("can_log")), out)
    return spark.read.parquet(out).select(*segments.SEGMENT_COLUMNS)


def build_segments_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Segments of one pooled series of all rows."""
    w = _wh(spark, root)
    return segments.build_segments_pooled(w.read("gps_log"), w.read("can_log"))


def export_segment_files(spark: SparkSession, root: str) -> DataFrame:
    """Segments in the stored wide layout, written as one dataset and read back."""
    w = _wh(spark, root)
    out = scratch_path(spark, "segment_rows")
    segments.write_segments(segments.segment_rows_wide(w.read("gps_log"), w.read("can_log")), out)
    return spark.read.parquet(out).select(*segments.WIDE_COLUMNS)


# Log quality and activity ------------------------------------------------------------

def _dedup(spark: SparkSession, root: str, table: str) -> DataFrame:
    out = scratch_path(spark, f"{table}_dedup")
    quality.dedup_log(_wh(spark, root).read(table)).write.parquet(out)
    return spark.read.parquet(out)


def dedup_can_log(spark: SparkSession, root: str) -> DataFrame:
    """Distinct CAN rows, written as a table and read back."""
    return _dedup(spark, root, "can_log")


def dedup_gps_log(spark: SparkSession, root: str) -> DataFrame:
    """Distinct GPS rows, written as a table and read back."""
    return _dedup(spark, root, "gps_log")


def gps_fix_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.gps_fix_quality(_wh(spark, root).read("gps_log"))


def can_signal_quality(spark: SparkSession, root: str) -> DataFrame:
    return quality.can_signal_quality(_wh(spark, root).read("can_log"))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals(_wh(spark, root).read("gps_log"))


def gps_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.gps_coverage_gaps(_wh(spark, root).read("gps_log"))


def trip_summary_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily mileage report per vehicle."""
    return tracks.trip_summary_by_day(_wh(spark, root).read("gps_log"))


def braking_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Braking episodes with the speed and place at which they began."""
    w = _wh(spark, root)
    return tracks.braking_episodes(w.read("can_log"), w.read("gps_log"))


def integrate_time_series(spark: SparkSession, root: str) -> DataFrame:
    """GPS fixes with the CAN values known at each, stored as a dataset and read back."""
    w = _wh(spark, root)
    path = scratch_path(spark, "integrated")
    tracks.integrate_time_series(w.read("gps_log"), w.read("can_log")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def vehicle_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips per vehicle split at GPS gaps over five minutes, with duration and length."""
    return tracks.vehicle_trips(_wh(spark, root).read("gps_log"))


def daily_vehicle_activity(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.daily_vehicle_activity(w.read("gps_log"), w.read("can_log"))


def vehicle_signal_catalog(spark: SparkSession, root: str) -> DataFrame:
    return quality.vehicle_signal_catalog(_wh(spark, root).read("can_log"))


def segments_without_can(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.segments_without_can(w.read("gps_log"), w.read("can_log"))


def clock_offset_by_trip(spark: SparkSession, root: str) -> DataFrame:
    """How far each vehicle's CAN clock is ahead of its GPS clock, per trip."""
    w = _wh(spark, root)
    return clocks.clock_offset_by_trip(w.read("gps_log"), w.read("can_log"))


def driving_scene_states(spark: SparkSession, root: str) -> DataFrame:
    """Scene of every driving segment, from a model of how scenes look and follow one another."""
    w = _wh(spark, root)
    return scenes.driving_scene_states(w.read("gps_log"), w.read("can_log"))


def rolling_signal_features(spark: SparkSession, root: str) -> DataFrame:
    """Every CAN reading with the statistics of its signal over the minute before."""
    return rolling.rolling_signal_features(_wh(spark, root).read("can_log"))


def signal_sketch_store(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary per vehicle, signal and day, then answer the weekly trend from them."""
    path = scratch_path(spark, "signal-summaries")
    summaries.summarise_days(_wh(spark, root).read("can_log")).write.parquet(path)
    return summaries.percentile_trend(spark.read.parquet(path))


def top_speed_segments(spark: SparkSession, root: str) -> DataFrame:
    return quality.top_speed_segments(_wh(spark, root).read("gps_log"))


def speed_consistency(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return quality.speed_consistency(w.read("gps_log"), w.read("can_log"))


def query_logs(spark: SparkSession, root: str) -> DataFrame:
    """Earliest GPS rows in the default time range, as the log lookup returns them."""
    w = _wh(spark, root)
    return logs.query_logs({"gps_log": w.read("gps_log"), "can_log": w.read("can_log")})


def filter_logs(spark: SparkSession, root: str) -> DataFrame:
    """CAN rows of the test vehicle in the default time range."""
    return logs.filter_logs(_wh(spark, root).read("can_log"), "KX-TEST-0001",
                            "2024-03-04 00:00:00", "2024-03-18 00:00:00")


# Stored segments and index -------------------------------------------------------------

def scan_segment_files(spark: SparkSession, root: str) -> DataFrame:
    return stored.scan_segment_files(_wh(spark, root).read("segment_rows"))


def list_segments(spark: SparkSession, root: str) -> DataFrame:
    return stored.list_segments(_wh(spark, root).read("segment_rows"))


def preview_segment(spark: SparkSession, root: str) -> DataFrame:
    return stored.preview_segment(_wh(spark, root).read("segment_rows"))


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return stored.segment_summary(_wh(spark, root).read("segment_rows"))


def describe_segments(spark: SparkSession, root: str) -> DataFrame:
    return stored.describe_segments(_wh(spark, root).read("segment_rows"))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    names = ["recordings", "can_csv_lines", "gps_csv_lines", "can_log", "gps_log", "segment_rows",
             "segment_index", "search_log"]
    return stored.table_counts({n: w.read(n) for n in names})


def index_staleness(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return stored.index_staleness(w.read("segment_rows"), w.read("segment_index"))


def embed_segment_texts(spark: SparkSession, root: str) -> DataFrame:
    return encoders.embed_segment_texts(_wh(spark, root).read("segment_index"), encoders.default_encoder(spark))


# Search --------------------------------------------------------------------------------

def cosine_scores(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    scored = search.cosine_scores(w.read("segment_index"), search.default_probe(w.read("search_log")))
    return scored.select("vehicle_id", "chunk_id", "chunk_file", "similarity")


def vector_top_k(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return search.vector_top_k(w.read("segment_index"), search.default_probe(w.read("search_log")))


def search_segments(spark: SparkSession, root: str) -> DataFrame:
    """Free-text search for the earliest logged request's text.

    The search log doubles as an embedding cache, so a logged text reuses the vector the
    service computed for it.
    """
    w = _wh(spark, root)
    log = w.read("search_log")
    first = log.orderBy("request_id").select("q").first()
    q = first["q"] if first else ""
    return search.search_segments(index.read_index(w), q, encoders.default_encoder(spark), known_vectors=log)


def batch_vector_search(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return search.batch_vector_search(w.read("search_log"), w.read("segment_index"))


def similar_segments(spark: SparkSession, root: str) -> DataFrame:
    return search.similar_segments(_wh(spark, root).read("segment_index"))


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    return search.duplicate_vectors(_wh(spark, root).read("segment_index"))


def invalid_search_requests(spark: SparkSession, root: str) -> DataFrame:
    return search.invalid_search_requests(_wh(spark, root).read("search_log"))


def search_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    return search.search_volume_by_day(_wh(spark, root).read("search_log"))


# Approximate -------------------------------------------------------------------------------

def approx_signal_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_signal_quantiles(_wh(spark, root).read("can_log"))


def approx_daily_active_vehicles(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return approx.approx_daily_active_vehicles(w.read("can_log"), w.read("gps_log"))


def approx_vector_top_k(spark: SparkSession, root: str) -> DataFrame:
    """Store the index in lists of near vectors, then answer the logged requests from these."""
    w = _wh(spark, root)
    lists = approx.segment_lists(w.read("segment_index"), scratch_path(spark, "segment-lists"))
    return approx.approx_vector_top_k(w.read("search_log"), lists)


def approx_near_duplicate_segments(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_near_duplicate_segments(_wh(spark, root).read("segment_index"))


def segment_kmeans(spark: SparkSession, root: str) -> DataFrame:
    return approx.segment_kmeans(_wh(spark, root).read("segment_index"))


def interpolate_gps_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed positions at 10 Hz along every vehicle's tracks."""
    return smoothing.interpolate_gps_tracks(_wh(spark, root).read("gps_log"))


def fleet_report(spark: SparkSession, root: str) -> DataFrame:
    """CAN statistics by vehicle, signal and day, with every subtotal."""
    return signals.fleet_report(_wh(spark, root).read("can_log"))


def find_signal_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Where each vehicle's speed comes closest to braking from 60 km/h."""
    return patterns.find_signal_pattern(_wh(spark, root).read("can_log"))


def map_tile_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Fixes, vehicles, speed and braking per map tile at every zoom level."""
    w = _wh(spark, root)
    return tiles.map_tile_pyramid(w.read("gps_log"), w.read("can_log"))
