"""Pattern search and map tiles on small logs, against plain Python versions."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from drivelake import schemas
from drivelake.operators import patterns, tiles

T0 = datetime(2024, 1, 1, 22, 59, 50)


def readings(spark, rows):
    return spark.createDataFrame([(T0 + timedelta(seconds=s), v, name, value) for s, v, name, value in rows],
                                 schemas.CAN_LOG)


def test_closest_stretch_equals_a_scan_of_all_starts(spark):
    rng = random.Random(5)
    rows = []
    for vehicle in ("a", "b"):
        for s in range(3 * 3600):
            if rng.random() < 0.97:
                rows += [(s + rng.choice((0, 0.5)), vehicle, "speed", float(rng.randrange(60)))] * rng.choice((1, 1, 2))
    rows += [(s, "short", "speed", 1.0) for s in range(2)] + [(s, "gap", "speed", 1.0) for s in (0, 1, 3, 4)]
    rows += [(s, None, "speed", 30.0) for s in range(9)] + [(s, "other", "rpm", 30.0) for s in range(9)]
    rows += [(5, "a", "speed", None), (6, "a", "speed", float("nan"))]
    pattern = [30.0, 20.0, 10.0]

    seen = defaultdict(lambda: defaultdict(list))
    for s, vehicle, name, value in rows:
        if vehicle and name == "speed" and value is not None and not math.isnan(value):
            seen[vehicle][math.floor(s)].append(value)
    want = {}
    for vehicle, seconds in seen.items():
        mean = {s: sum(v) / len(v) for s, v in seconds.items()}
        found = [(math.sqrt(sum((mean[s + i] - p) ** 2 for i, p in enumerate(pattern)) / 3), s)
                 for s in mean if all(s + i in mean for i in range(3))]
        if found:
            want[vehicle] = min(found)
    got = {r["vehicle_id"]: r for r in patterns.find_signal_pattern(readings(spark, rows), pattern=pattern).collect()}
    assert set(got) == set(want) == {"a", "b"}
    for vehicle, (distance, second) in want.items():
        assert got[vehicle]["start_ts"] == T0 + timedelta(seconds=second)
        assert got[vehicle]["distance"] == pytest.approx(distance)


def test_stretch_across_two_pieces_and_pattern_longer_than_a_piece(spark):
    # 23:00:00 is ten seconds after T0, where one piece ends and the next begins.
    rows = [(s, "v", "speed", float(abs(s - 10))) for s in range(4000)]
    row = patterns.find_signal_pattern(readings(spark, rows), pattern=[2, 1, 0, 1, 2]).collect()[0]
    assert (row["start_ts"], row["distance"]) == (T0 + timedelta(seconds=8), 0.0)
    row = patterns.find_signal_pattern(readings(spark, rows), pattern=range(5, 3905)).collect()[0]
    assert (row["start_ts"], row["distance"]) == (T0 + timedelta(seconds=15), 0.0)


def test_tiles_add_up_from_zoom_to_zoom(spark):
    nan = float("nan")
    gps = spark.createDataFrame([
        (T0, "a", 35.0, 139.0, 10.0, 0.0), (T0, "a", 35.0, 139.0, nan, 0.0), (T0, "a", 35.0, 139.0, 30.0, 0.0),
        (T0 + timedelta(seconds=1), "a", 35.0, 139.0, None, 0.0), (T0, "b", 35.0, 139.0, 50.0, 0.0),
        (T0, "b", -35.0, -70.0, nan, 0.0), (T0, "b", 86.0, 1.0, 1.0, 0.0), (T0, "b", 1.0, 180.0, 1.0, 0.0),
        (T0, "b", 0.0, 0.0, 1.0, 0.0), (T0, None, 35.0, 139.0, 1.0, 0.0), (T0, "b", None, 139.0, 1.0, 0.0)],
        schemas.GPS_LOG)
    can = readings(spark, [(1, "a", "brake", 0.5), (2, "a", "brake", 0.0), (3, "a", "brake", 0.1)])
    got = {(r["zoom"], r["x"], r["y"]): tuple(r)[3:] for r in tiles.map_tile_pyramid(gps, can).collect()}
    assert got[0, 0, 0] == (4, 2, 40.0, 2)

    def place(lat, lon):
        """The tile at the greatest zoom, by another form of the projection."""
        south = 0.5 - math.asinh(math.tan(math.radians(lat))) / (2 * math.pi)
        return 16, int((lon + 180) / 360 * 65536), int(south * 65536)

    assert got[place(35, 139)] == (3, 2, 40.0, 2) and got[place(-35, -70)] == (1, 1, None, 0)
    for zoom in range(16):
        below = defaultdict(lambda: [0, 0])
        for (z, x, y), (n, _, _, braked) in got.items():
            if z == zoom + 1:
                below[x // 2, y // 2][0] += n
                below[x // 2, y // 2][1] += braked
        assert {(x, y): [v[0], v[3]] for (z, x, y), v in got.items() if z == zoom} == below


def test_empty_logs_have_neither_stretches_nor_tiles(spark):
    gps, can = spark.createDataFrame([], schemas.GPS_LOG), spark.createDataFrame([], schemas.CAN_LOG)
    assert patterns.find_signal_pattern(can).count() == 0
    assert tiles.map_tile_pyramid(gps, can).count() == 0
