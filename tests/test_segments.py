"""Segmentation rules on small hand-built logs with hand-derived answers."""

import math
from datetime import datetime, timedelta

import pytest

from drivelake import schemas
from drivelake.operators import segments, windows

T0 = datetime(2024, 1, 1)


def gps_rows(seconds, vehicle="v1", start=T0, speed=None):
    rows = []
    for i, s in enumerate(seconds):
        sp = float(speed(i)) if speed else 40.0
        rows.append((start + timedelta(seconds=s), vehicle, 35.68 + 0.001 * i, 139.76 + 0.001 * i, sp,
                     float((18 * i) % 360)))
    return rows


def gps_df(spark, rows):
    return spark.createDataFrame(rows, schemas.GPS_LOG)


def can_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CAN_LOG)


@pytest.mark.parametrize("n,chunks", [(0, 0), (30, 0), (60, 0), (61, 1), (120, 1), (121, 2), (180, 2), (600, 9)])
def test_last_window_is_always_dropped(spark, n, chunks):
    gps = gps_df(spark, gps_rows(range(n))) if n else spark.createDataFrame([], schemas.GPS_LOG)
    assert windows.number_segments(gps).count() == chunks


def test_windows_start_at_first_second(spark):
    gps = gps_df(spark, gps_rows([7.9 + i for i in range(130)]))
    first = windows.assign_windows(gps).orderBy("ts").first()
    bounds = windows.gps_time_bounds(gps).first()
    epoch7 = int((T0 - datetime(1970, 1, 1)).total_seconds()) + 7
    assert bounds["s0"] == epoch7
    assert first["window_start"] == epoch7 and first["window_idx"] == 0
    w0 = windows.assign_windows(gps).where("window_idx = 0").agg({"sec": "max"}).first()[0]
    assert w0 == epoch7 + 59


def test_gaps_skip_empty_windows_and_single_rows_have_null_std(spark):
    gps = gps_df(spark, gps_rows([0, 130, 200]))
    feats = windows.kept_windows(gps)[0].orderBy("window_idx").collect()
    assert [(r["window_idx"], r["chunk_id"]) for r in feats] == [(0, 0), (2, 1)]
    assert all(r["speed_std"] is None for r in feats)


def test_vehicles_have_their_own_anchors(spark):
    rows = gps_rows(range(0, 130), "a") + gps_rows(range(0, 130), "b", start=T0 + timedelta(seconds=17))
    bounds = {r["vehicle_id"]: r["s0"] for r in windows.gps_time_bounds(gps_df(spark, rows)).collect()}
    assert bounds["b"] - bounds["a"] == 17
    assert windows.number_segments(gps_df(spark, rows)).count() == 4


def test_pooled_series_mixes_vehicles(spark):
    rows = gps_rows(range(0, 61), "a") + gps_rows(range(61, 130), "b")
    gps = gps_df(spark, rows)
    pooled = segments.build_segments_pooled(gps, can_df(spark, []))
    assert pooled.select("chunk_id").distinct().count() == 2
    assert {r["vehicle_id"] for r in pooled.collect()} == {"a", "b"}


def test_window_without_can_keeps_empty_map(spark):
    gps = gps_df(spark, gps_rows(range(0, 130)))
    out = segments.build_segments(gps, can_df(spark, [])).collect()
    assert out and all(r["can_stats"] == {} for r in out)


def test_nan_counts_as_missing(spark):
    gps = gps_df(spark, gps_rows(range(0, 70), speed=lambda i: float("nan") if i % 2 else 10.0))
    feats = windows.gps_window_features(gps).first()
    assert feats["speed_mean"] == 10.0 and feats["speed_std"] == 0.0 and feats["n_rows"] == 60


def test_heading_change_takes_the_short_arc(spark):
    headings = [359.0, 1.0, 3.0, None, 358.0]
    rows = [(T0 + timedelta(seconds=i), "v", 1.0, 2.0, 3.0, h) for i, h in enumerate(headings)]
    rows += [(T0 + timedelta(seconds=61 + i), "v", 1.0, 2.0, 3.0, 0.0) for i in range(5)]
    out = segments.segment_heading_change(gps_df(spark, rows)).orderBy("chunk_id").first()
    assert out["chunk_id"] == 0 and out["n_headings"] == 4
    assert out["heading_change"] == pytest.approx(2.0 + 2.0 + 5.0)
