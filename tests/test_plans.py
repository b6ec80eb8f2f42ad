"""Index build and merge, the restartable chain, streaming restarts, order-based reports."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from compare import data_dir
from drivelake import jobs, schemas
from drivelake.operators import encoders, quality, segments
from drivelake.plans import refresh
from drivelake.sources.warehouse import Warehouse
from drivelake.streaming import jobs as stream_jobs

T0 = datetime(2024, 1, 1)


def _copy(spark, names, tmp_path, scale="sf0.001"):
    src = Warehouse(spark, data_dir(scale))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for n in names:
        src.read(n).write.parquet(wh.path(n))
    return wh


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_resumes_after_a_stop(spark, tmp_path):
    names = ["recordings", "can_csv_lines", "gps_csv_lines"]
    enc = encoders.HashingEncoder()
    full = _copy(spark, names, tmp_path / "a")
    whole = {r["table_name"]: r["row_count"] for r in refresh.refresh_all(full, enc, str(tmp_path / "run-a")).collect()}
    part = _copy(spark, names, tmp_path / "b")
    refresh.refresh_all(part, enc, str(tmp_path / "run-b"), stop_after="segments")
    resumed = {r["table_name"]: r["row_count"] for r in refresh.refresh_all(part, enc, str(tmp_path / "run-b")).collect()}
    assert resumed == whole and whole["segment_index"] > 0
    assert _rows(part.read("segment_index")) == _rows(full.read("segment_index"))


def test_refresh_takes_one_kind_of_upload_and_then_the_other(spark, tmp_path):
    names = ["recordings", "can_csv_lines", "gps_csv_lines"]
    both, wh = _copy(spark, names, tmp_path / "a"), _copy(spark, names[1:], tmp_path / "b")
    run, enc = str(tmp_path / "run"), encoders.HashingEncoder()
    uploads = both.read("recordings")
    wh.replace("recordings", uploads.where("kind = 'can'"))
    first = {r["table_name"]: r["row_count"] for r in refresh.refresh_all(wh, enc, run).collect()}
    assert first["can_log"] > 0 and first["gps_log"] == first["segment_index"] == 0
    wh.replace("recordings", uploads)
    second = {r["table_name"]: r["row_count"] for r in refresh.refresh_all(wh, enc, run).collect()}
    assert second["gps_log"] > 0 and second["segment_index"] > 0


def test_segments_written_twice_leave_no_stale_chunks(spark, tmp_path):
    gps = spark.createDataFrame([(T0 + timedelta(seconds=i), "v", 1.0, 2.0, 3.0, 4.0) for i in range(250)],
                                schemas.GPS_LOG)
    can = spark.createDataFrame([], schemas.CAN_LOG)
    out = str(tmp_path / "segments")
    segments.write_segments(segments.build_segments(gps, can), out)
    segments.write_segments(segments.build_segments(gps.where(F.col("ts") < T0 + timedelta(seconds=100)), can), out)
    assert spark.read.parquet(out).select("chunk_id").distinct().count() == 1


def test_stream_dedup_restart_neither_loses_nor_repeats(spark, tmp_path):
    rows = [(T0 + timedelta(seconds=i % 7), "v", "speed", float(i % 7)) for i in range(40)]
    src = tmp_path / "src"
    spark.createDataFrame(rows[:20], schemas.CAN_LOG).coalesce(1).write.parquet(str(src / "a"))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    glob = str(src / "*" / "*.parquet")
    first = stream_jobs.stream_log_dedup(spark, glob, schemas.CAN_LOG, sink, ckpt).count()
    spark.createDataFrame(rows[20:], schemas.CAN_LOG).coalesce(1).write.parquet(str(src / "b"))
    second = stream_jobs.stream_log_dedup(spark, glob, schemas.CAN_LOG, sink, ckpt)
    assert first == 7 and second.count() == 7 and second.distinct().count() == 7


def test_late_arrivals_match_a_scan_in_file_order(spark):
    folder = data_dir("sf0.01")
    got = {r["vehicle_id"]: (r["n_rows"], r["n_late"], r["max_delay_s"]) for r in jobs.late_arrivals(spark, folder).collect()}
    rows = Warehouse(spark, folder).read("gps_log").select("vehicle_id", "ts", "_metadata.row_index") \
        .orderBy("row_index").collect()
    newest, want = {}, {}
    for r in rows:
        v = r["vehicle_id"]
        if v is None:
            continue
        n, late, worst = want.get(v, (0, 0, None))
        prev = newest.get(v)
        if prev is not None and (prev - r["ts"]) > timedelta(hours=1):
            delay = (prev - r["ts"]).total_seconds()
            late, worst = late + 1, delay if worst is None else max(worst, delay)
        want[v] = (n + 1, late, worst)
        newest[v] = r["ts"] if prev is None else max(prev, r["ts"])
    assert got.keys() == want.keys()
    for v in want:
        assert got[v][:2] == want[v][:2]
        assert (got[v][2] is None) == (want[v][2] is None)
        if want[v][2] is not None:
            assert abs(got[v][2] - want[v][2]) < 1e-6


def test_coverage_gaps_cross_hour_buckets(spark):
    gps = spark.createDataFrame([(T0 + timedelta(minutes=m), "v", 1.0, 2.0, 3.0, 4.0) for m in (0, 0, 59, 61, 62)] +
                                [(T0, None, 1.0, 2.0, 3.0, 4.0)], schemas.GPS_LOG)
    gaps = sorted((r["gap_start"], r["gap_s"]) for r in quality.gps_coverage_gaps(gps).collect())
    assert gaps == [(T0, 3540.0), (T0 + timedelta(minutes=59), 120.0), (T0 + timedelta(minutes=61), 60.0)]
