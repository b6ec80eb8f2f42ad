"""Clock offsets: planted shifts are found, and scores equal a direct computation."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from drivelake import schemas
from drivelake.operators import clocks

T0 = datetime(2024, 3, 4, 8, 3, 20)


def at(seconds):
    return T0 + timedelta(microseconds=round(seconds * 1e6))


def drive(seconds, seed):
    """A made-up speed curve."""
    rng = np.random.default_rng(seed)
    return 60 + sum(a * np.sin(seconds / p) for a, p in zip(rng.uniform(5, 15, 4), (3.1, 11, 37, 90)))


def direct(fixes, readings, lag):
    """Correlation at one lag, pair by pair."""
    pairs, times = [], sorted(readings)
    for t, v in fixes.items():
        q = round(t + lag, 6)
        before, after = [s for s in times if s <= q], [s for s in times if s >= q]
        if before and after and after[0] - before[-1] <= 5:
            a, b = before[-1], after[0]
            pairs.append((v, readings[a] + (readings[b] - readings[a]) * ((q - a) / (b - a) if b > a else 0)))
    return np.corrcoef(np.transpose(pairs))[0, 1]


def test_planted_offsets_are_found(spark):
    gps, can, planted = [], [], {}
    for k, (vehicle, start, shift) in enumerate([("a", 0, 2.3), ("a", 2000, -7.0), ("b", 100, 0.0), ("c", 0, 9.9)]):
        s = start + np.arange(0, 900, 1.0)
        c = start + np.arange(-20, 920, 0.5)
        c = c[(c < start + 300) | (c > start + 320)]
        fixes = dict(zip(s.tolist(), drive(s, k).tolist()))
        readings = dict(zip(np.round(c + shift, 6).tolist(), drive(c, k).tolist()))
        planted[vehicle, at(start)] = shift, fixes, readings
        gps += [(at(t), vehicle, None, None, v, None) for t, v in fixes.items()]
        can += [(at(t), vehicle, "speed", v) for t, v in readings.items()]
    gps += [gps[5], (gps[5][0], "a", None, None, -1.0, None), (at(1), None, None, None, 3.0, None), (at(1500), "a", None, None, float("nan"), None),
            *[(at(t), "short", None, None, float(t), None) for t in range(50)], *[(at(t), "still", None, None, 0.0, None) for t in range(100)]]
    can += [(at(t), v, "speed", float(t)) for t in range(100) for v in ("short", "still")] + [(at(3), "a", "Speed", 900.0), (at(3), "a", "speed", None)]
    found = clocks.clock_offset_by_trip(spark.createDataFrame(gps, schemas.GPS_LOG), spark.createDataFrame(can, schemas.CAN_LOG)).collect()
    assert {(r["vehicle_id"], r["start_ts"]) for r in found} == planted.keys()
    for r in found:
        shift, fixes, readings = planted[r["vehicle_id"], r["start_ts"]]
        assert abs(r["offset_s"] - shift) <= 0.1
        assert r["score"] == pytest.approx(direct(fixes, readings, r["offset_s"]), abs=1e-9)


def test_equal_scores_take_the_offset_nearest_to_zero(spark):
    gps = spark.createDataFrame([(at(t), "a", None, None, float(t), None) for t in range(100)], schemas.GPS_LOG)
    can = spark.createDataFrame([(at(t), "a", "speed", 2.0 * t) for t in range(-20, 120)], schemas.CAN_LOG)
    [r] = clocks.clock_offset_by_trip(gps, can).collect()
    assert r["offset_s"] == 0.0 and r["score"] == pytest.approx(1)
    assert clocks.clock_offset_by_trip(gps.limit(0), can).collect() == []
    assert clocks.clock_offset_by_trip(gps, can.limit(0)).collect() == []
