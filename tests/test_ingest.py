"""CSV recordings to log tables, on small recordings built here (all values made up)."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from drivelake import schemas
from drivelake.operators import ingest
from drivelake.sources import csv_lines
from drivelake.sources.warehouse import Warehouse

T0 = datetime(2024, 1, 1)


def recordings(spark, rows):
    return spark.createDataFrame([(rid, kind, f"uploads/{rid}.csv", veh, origin, origin + timedelta(hours=1))
                                  for rid, kind, veh, origin in rows], schemas.RECORDINGS)


def lines(spark, files):
    out = []
    for rid, text_lines in files.items():
        out += [(rid, i, line) for i, line in enumerate(text_lines)]
    return spark.createDataFrame(out, schemas.CSV_LINES)


def test_quoted_fields_carriage_returns_and_empty_lines(spark):
    df = lines(spark, {1: ['a,b,"c,d",e\r', '', 'x,"y ""q""",,z\r', '\r', '1,2']}).where("line_no > 0")
    parsed = (csv_lines.numbered_data_lines(df)
              .select("line_no", "row_idx", csv_lines.split_fields(F.col("text")).alias("f"))
              .orderBy("line_no").collect())
    assert [(r["line_no"], r["row_idx"]) for r in parsed] == [(2, 0), (4, 1)]
    assert parsed[0]["f"] == ["x", 'y "q"', "", "z"]


def test_row_positions_span_blocks(spark):
    body = ["h"] + [("" if i % 7 == 0 else str(i)) for i in range(1, 300)]
    df = lines(spark, {5: body})
    got = csv_lines.numbered_data_lines(df, block=16).orderBy("line_no").collect()
    expected = [i for i in range(1, 300) if i % 7 != 0]
    assert [r["line_no"] for r in got] == expected
    assert [r["row_idx"] for r in got] == list(range(len(expected)))


def test_can_unpivot_missing_tokens_and_rejection(spark):
    recs = recordings(spark, [(1, "can", "car", T0), (2, "can", "car2", T0), (3, "can", "car3", T0)])
    files = {
        1: ["center,steering,Speed,brake,speed", '"img,1.jpg",0.5,9,NA,10.25', "img2.jpg,,9,N/A,11"],
        2: ["steering,speed", "1.0,abc", "2.0,3.0"],
        3: ["steering,throttle"],
    }
    rows, status = ingest.load_can(recs, lines(spark, files))
    got = sorted((r["ts"], r["signal"], r["value"]) for r in rows.collect())
    assert got == [(T0, "brake", 0.0), (T0, "speed", 10.25), (T0, "steering", 0.5),
                   (T0 + timedelta(milliseconds=100), "brake", 0.0), (T0 + timedelta(milliseconds=100), "speed", 11.0),
                   (T0 + timedelta(milliseconds=100), "steering", 0.0)]
    st = {r["recording_id"]: (r["status"], r["bad_line_no"], r["data_rows"]) for r in status.collect()}
    assert st == {1: ("ok", None, 2), 2: ("rejected", 1, 2), 3: ("empty", None, 0)}
    long = ingest.unpivot_can_signals(recs, lines(spark, files)).where("recording_id = 1 and signal = 'brake'")
    assert [r["value"] for r in long.collect()] == [None, None]


def test_gps_aliases_first_spelling_wins_and_blank_is_zero(spark):
    recs = recordings(spark, [(1, "gps", "g", T0), (2, "gps", "g2", T0)])
    files = {1: ["latitude,lat,lon,Speed,speed", "1.5,,2.5,7,8"], 2: ["LAT,LON", "1,2"]}
    cols = {r["recording_id"]: tuple(r)[1:] for r in ingest.resolve_gps_columns(recs, lines(spark, files)).collect()}
    assert cols[1] == ("lat", "lon", "speed", None) and cols[2] == (None, None, None, None)
    fixes = {r["recording_id"]: tuple(r)[2:] for r in ingest.zero_fill_cells(recs, lines(spark, files)).collect()}
    assert fixes[1] == (0.0, 2.5, 8.0, 0.0) and fixes[2] == (0.0, 0.0, 0.0, 0.0)


def test_stamps_are_exact_microseconds(spark):
    recs = recordings(spark, [(1, "can", "c", T0 + timedelta(microseconds=7))])
    files = {1: ["speed"] + ["1"] * 12}
    stamped = ingest.stamp_rows(recs, lines(spark, files), lines(spark, {})).orderBy("row_idx").collect()
    assert stamped[11]["ts"] == T0 + timedelta(microseconds=7 + 1_100_000)


def test_recording_overlaps_found_across_buckets(spark):
    recs = recordings(spark, [(1, "gps", "v", T0), (2, "gps", "v", T0 + timedelta(minutes=59)),
                              (3, "gps", "v", T0 + timedelta(hours=5)), (4, "gps", "w", T0)])
    files = {rid: ["lat"] + ["1"] * 7200 for rid in (1, 2, 4)}
    files[3] = ["lat", "1"]
    found = ingest.recording_overlaps(recs, lines(spark, {}), lines(spark, files)).collect()
    assert [(r["recording_id_a"], r["recording_id_b"]) for r in found] == [(1, 2)]
    assert found[0]["overlap_s"] == 7199 - 59 * 60


def test_replace_keeps_rows_when_nothing_loads_and_reruns_do_not_duplicate(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    old = spark.createDataFrame([(T0, "old", "speed", 1.0)], schemas.CAN_LOG)
    old.write.parquet(wh.path("can_log"))
    recs = recordings(spark, [(1, "can", "car", T0)])
    empty = lines(spark, {1: ["speed"]})
    _, n, _ = ingest.ingest_can_csv(recs, empty, wh)
    assert n is None and wh.count("can_log") == 1
    full = lines(spark, {1: ["speed", "1", "2"]})
    for _ in range(2):
        out, n, _ = ingest.ingest_can_csv(recs, full, wh)
        assert n == 2 and out.count() == 2


def test_reload_by_vehicle_is_idempotent_and_keeps_others(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    spark.createDataFrame([(T0, "car", "speed", 5.0), (T0, "other", "speed", 6.0), (T0, None, "speed", 7.0),
                           (T0, None, "speed", 7.0)], schemas.CAN_LOG).write.parquet(wh.path("can_log"))
    recs = recordings(spark, [(1, "can", "car", T0)])
    files = lines(spark, {1: ["speed", "1", "2"]})
    first = sorted(map(tuple, ingest.reload_can_by_vehicle(recs, files, wh).collect()), key=str)
    second = sorted(map(tuple, ingest.reload_can_by_vehicle(recs, files, wh).collect()), key=str)
    assert first == second and len(first) == 5
    assert sum(1 for r in first if r[1] is None) == 2


def test_ingest_fails_without_recordings(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    recordings(spark, [(1, "video", "c", T0)]).write.parquet(wh.path("recordings"))
    with pytest.raises(FileNotFoundError):
        ingest.ingest_recordings(wh)


def test_ingest_with_one_kind_keeps_the_other_log(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    recordings(spark, [(1, "can", "c", T0)]).write.parquet(wh.path("recordings"))
    lines(spark, {1: ["speed", "1", "2"]}).write.parquet(wh.path("can_csv_lines"))
    lines(spark, {}).write.parquet(wh.path("gps_csv_lines"))
    spark.createDataFrame([(T0, "old", 1.0, 2.0, 3.0, 4.0)], schemas.GPS_LOG).write.parquet(wh.path("gps_log"))
    report = {r["table_name"]: tuple(r)[1:] for r in ingest.ingest_recordings(wh).collect()}
    assert report == {"can_log": (2, 1, 0), "gps_log": (1, 0, 0)}


def test_init_tables_is_idempotent(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    spark.createDataFrame([(T0, "car", "speed", 5.0)], schemas.CAN_LOG).write.parquet(wh.path("can_log"))
    first = {r["table_name"]: r["row_count"] for r in ingest.init_log_tables(wh).collect()}
    second = {r["table_name"]: r["row_count"] for r in ingest.init_log_tables(wh).collect()}
    assert first == second == {"can_log": 1, "gps_log": 0, "segment_index": 0}


def test_row_position_methods_agree(spark):
    body = {7: ["h"] + [("" if i % 5 == 0 else str(i)) for i in range(1, 200)],
            8: ["h"] + [str(i) for i in range(1, 50)],
            9: ["h", "", "\r", "1"]}
    df = lines(spark, body)
    whole = sorted(tuple(r) for r in csv_lines.numbered_data_lines(df).select("recording_id", "line_no", "row_idx").collect())
    by_blocks = sorted(tuple(r) for r in csv_lines.numbered_data_lines(df, block=8)
                       .select("recording_id", "line_no", "row_idx").collect())
    assert whole == by_blocks
    assert [r for r in whole if r[0] == 9] == [(9, 3, 0)]
    no_gaps = csv_lines.numbered_data_lines(lines(spark, {8: body[8]})).collect()
    assert sorted(r["row_idx"] for r in no_gaps) == list(range(49))


def test_reload_rewrites_only_touched_buckets(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    spark.createDataFrame([(T0, f"veh{i}", "speed", float(i)) for i in range(40)] + [(T0, None, "speed", 1.0)],
                          schemas.CAN_LOG).write.parquet(wh.path("can_log"))
    recs = recordings(spark, [(1, "can", "veh3", T0)])
    files = lines(spark, {1: ["speed", "7", "8"]})
    first = sorted(map(tuple, ingest.reload_can_by_vehicle(recs, files, wh, buckets=8).collect()), key=str)
    assert wh.partitioned_by("can_log", ingest.BUCKET_COLUMN)
    folder = tmp_path / "can_log.parquet"
    untouched = sorted(p for p in folder.iterdir() if p.is_dir())
    stamps = {p.name: sorted(f.stat().st_mtime_ns for f in p.iterdir()) for p in untouched}
    second = sorted(map(tuple, ingest.reload_can_by_vehicle(recs, files, wh, buckets=8).collect()), key=str)
    assert first == second and len(first) == 42
    assert [r for r in first if r[1] == "veh3"] == [(T0, "veh3", "speed", 7.0),
                                                    (T0 + timedelta(milliseconds=100), "veh3", "speed", 8.0)]
    changed = [p.name for p in untouched if sorted(f.stat().st_mtime_ns for f in p.iterdir()) != stamps[p.name]]
    assert len(changed) == 1


def test_folder_of_files_loads_like_the_line_tables(spark, tmp_path):
    t0 = datetime(2024, 1, 1)
    recordings = spark.createDataFrame(
        [(1, "can", "a.csv", "v", t0, t0), (2, "gps", "b.csv", "v", t0, t0), (3, "can", "c.csv", "w", t0, t0),
         (4, "can", "missing.csv", "w", t0, t0)], schemas.RECORDINGS)
    folder = tmp_path / "uploads"
    folder.mkdir()
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(FileNotFoundError):
        ingest.ingest_csv_folder(recordings, str(folder), wh)
    assert not wh.exists("can_log")
    (folder / "can_1.csv").write_bytes(b"speed,other\r\n5,x\r\n\r\n,y\n")
    (folder / "can_3.csv").write_bytes(b"speed\nfast\n")
    (folder / "notes.txt").write_bytes(b"not an upload\n")
    rows, status = ingest.ingest_csv_folder(recordings, str(folder), wh)
    found = sorted((r["table_name"], r["ts"], r["vehicle_id"], r["signal"], r["value"]) for r in rows.collect())
    assert found == [("can_log", t0, "v", "speed", 5.0),
                     ("can_log", t0 + timedelta(milliseconds=100), "v", "speed", 0.0)]
    assert {r["recording_id"]: r["status"] for r in status.collect()} == {
        1: "ok", 2: "empty", 3: "rejected", 4: "empty"}
    (folder / "gps_2.csv").write_bytes(b"latitude,lon\n1.5,2.5\n")
    rows, _ = ingest.ingest_csv_folder(recordings, str(folder), wh)
    assert [(r["lat"], r["lon"], r["speed"]) for r in rows.where("table_name = 'gps_log'").collect()] == [(1.5, 2.5, 0.0)]
