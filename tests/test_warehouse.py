"""Table changes that are stopped at any step, and erasing a vehicle."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from drivelake import schemas
from drivelake.operators import erasure, ingest
from drivelake.sources.warehouse import Warehouse

ROWS = "id int, part string"


class Stopped(Exception):
    pass


def stop_after(monkeypatch, moves):
    """Let a warehouse move folders ``moves`` times, then fail as a lost process would."""
    done, move = [], Warehouse._move

    def counted(fs, source, target):
        if len(done) == moves:
            raise Stopped
        done.append(source)
        return move(fs, source, target)
    monkeypatch.setattr(Warehouse, "_move", staticmethod(counted))


def rows_of(wh, name):
    return sorted(tuple(r) for r in wh.read(name).select("id", "part").collect())


@pytest.mark.parametrize("moves", [0, 1])
def test_a_stopped_replacement_is_finished_or_left_out(spark, tmp_path, monkeypatch, moves):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace("t", spark.createDataFrame([(1, "a"), (2, "b")], ROWS))
    with monkeypatch.context() as m:
        stop_after(m, moves)
        with pytest.raises(Stopped):
            wh.replace("t", wh.read("t").where("id = 2"))
    assert wh.exists("t")
    assert rows_of(wh, "t") == ([(1, "a"), (2, "b")] if moves == 0 else [(2, "b")])
    wh.replace("t", spark.createDataFrame([(3, "c")], ROWS))
    assert rows_of(wh, "t") == [(3, "c")]


@pytest.mark.parametrize("moves", range(5))
def test_stopped_partitions_lose_no_other_rows(spark, tmp_path, monkeypatch, moves):
    wh = Warehouse(spark, str(tmp_path))
    wh.write_partitioned("t", spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], ROWS), "part")
    new = spark.createDataFrame([(10, "a"), (20, "b")], ROWS)
    with monkeypatch.context() as m:
        stop_after(m, moves)
        if moves < 4:
            with pytest.raises(Stopped):
                wh.replace_partitions("t", new, "part")
        else:
            wh.replace_partitions("t", new, "part")
    assert rows_of(wh, "t") == [(3, "c"), (10, "a"), (20, "b")]
    wh.replace_partitions("t", wh.read("t").where("part = 'a'").withColumn("id", F.col("id") + 1), "part")
    assert rows_of(wh, "t") == [(3, "c"), (11, "a"), (20, "b")]


def test_a_failed_write_leaves_the_old_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace("t", spark.createDataFrame([(1, "a")], ROWS))
    with pytest.raises(PySparkException):
        wh._swap("t", wh.read("t").select(F.raise_error(F.lit("made to fail")).cast("int").alias("id"), "part").write)
    assert rows_of(wh, "t") == [(1, "a")]


def fleet(spark, folder):
    """Two vehicles and rows without one, in all seven tables; repeats included."""
    wh = Warehouse(spark, folder)
    ids = ["A", "A", "B", None]
    at = "timestamp_ntz'2024-03-04 00:00:00'"
    wh.replace("recordings", spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "recording_id long, vehicle_id string").selectExpr(
        "recording_id", "'can' kind", "'f' file_name", "vehicle_id", f"{at} origin_ts", f"{at} uploaded_at"))
    for kind in ("can", "gps"):
        wh.replace(f"{kind}_csv_lines", spark.createDataFrame([(1, 0, "x"), (2, 0, "x"), (3, 0, "x"), (9, 0, "x")], schemas.CSV_LINES))
    vehicles = spark.createDataFrame([(i,) for i in ids], "vehicle_id string")
    for name in ("can_log", "gps_log", "segment_index", "segment_rows"):
        schema = schemas.GPS_LOG if name == "segment_rows" else {
            "can_log": schemas.CAN_LOG, "gps_log": schemas.GPS_LOG, "segment_index": schemas.SEGMENT_INDEX}[name]
        wh.replace(name, vehicles.select(*[F.col(f.name) if f.name == "vehicle_id" else F.lit(None).cast(f.dataType).alias(f.name)
                                           for f in schema]))
    return wh


@pytest.mark.parametrize("moves", [0, 1, 4, 9, 13])
def test_a_stopped_erasure_is_completed(spark, tmp_path, monkeypatch, moves):
    wh = fleet(spark, str(tmp_path))
    with monkeypatch.context() as m:
        stop_after(m, moves)
        with pytest.raises(Stopped):
            erasure.erase_vehicle(wh, "A")
    erasure.erase_vehicle(wh, "A")
    for kind in ("can", "gps"):
        assert sorted(r["recording_id"] for r in wh.read(f"{kind}_csv_lines").collect()) == [2, 9]
    assert [r["vehicle_id"] for r in wh.read("recordings").collect()] == ["B"]
    for name in ("can_log", "gps_log", "segment_rows", "segment_index"):
        assert {r["vehicle_id"] for r in wh.read(name).collect()} == {"B", None}
        assert len(wh.old_versions(name)) == 1


def test_erasure_reports_rows_and_keeps_the_layout(spark, tmp_path):
    wh = fleet(spark, str(tmp_path))
    wh.write_partitioned("can_log", wh.read("can_log").withColumn(
        ingest.BUCKET_COLUMN, ingest.vehicle_bucket(F.col("vehicle_id"))), ingest.BUCKET_COLUMN)
    got = {r[0]: (r[1], r[2]) for r in erasure.erase_vehicle(wh, "A").collect()}
    logs = dict.fromkeys(("can_log", "gps_log", "segment_rows", "segment_index"), (2, 2))
    assert got == {"can_csv_lines": (2, 2), "gps_csv_lines": (2, 2), "recordings": (2, 1), **logs}
    assert wh.partitioned_by("can_log", ingest.BUCKET_COLUMN)
    assert all(r[1] == 0 for r in erasure.erase_vehicle(wh, "nobody").collect())


def test_a_recording_without_known_signals_is_not_loaded(spark, tmp_path):
    """Capitalised signals load nothing; a GPS file without known columns still gives rows."""
    wh = Warehouse(spark, str(tmp_path))
    at = "timestamp_ntz'2024-03-04 00:00:00'"
    wh.replace("recordings", spark.createDataFrame(
        [(1, "can"), (2, "can"), (3, "gps")], "recording_id long, kind string").selectExpr(
        "recording_id", "kind", "'f' file_name", "'A' vehicle_id", f"{at} origin_ts", f"{at} uploaded_at"))
    wh.replace("can_csv_lines", spark.createDataFrame(
        [(1, 0, "speed"), (1, 1, "3"), (2, 0, "Speed"), (2, 1, "3")], schemas.CSV_LINES))
    wh.replace("gps_csv_lines", spark.createDataFrame([(3, 0, "LAT,LON"), (3, 1, "1,2")], schemas.CSV_LINES))
    report = {r["table_name"]: (r["row_count"], r["recordings_loaded"], r["recordings_rejected"])
              for r in ingest.ingest_recordings(wh).collect()}
    assert report == {"can_log": (1, 1, 0), "gps_log": (1, 1, 0)}
