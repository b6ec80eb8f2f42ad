"""Smoothed tracks against a dense least-squares solution over all states of a track at once."""

import datetime as dt

import numpy as np
import pytest

from drivelake.operators import smoothing

START = dt.datetime(2024, 3, 4, 7, 59, 58)
SCHEMA = "vehicle_id string, ts timestamp_ntz, lat double, lon double, speed double, heading double"


def dense(seconds, places, wanted, drift=1e-10, error=1e-10, first=1e-7):
    """Expected positions at ``wanted`` seconds, each of which gets a state of its own."""
    times = sorted({*seconds, *wanted})
    n, at = len(times), {t: i for i, t in enumerate(times)}
    rows, right = [], []

    def add(entries, value, deviation):
        row = np.zeros(2 * n)
        for i, x in entries:
            row[i] = x
        rows.append(row / deviation)
        right.append(np.asarray(value) / deviation)

    for t, place in zip(seconds, places):
        add([(2 * at[t], 1)], np.subtract(place, places[0]), error ** .5)
    add([(2 * at[seconds[0]] + 1, 1)], [0, 0], first ** .5)
    for i in range(n - 1):
        h = times[i + 1] - times[i]
        # The noise of position and velocity, turned into two independent ones.
        add([(2 * i + 1, -1), (2 * i + 3, 1)], [0, 0], (drift * h) ** .5)
        add([(2 * i, -1), (2 * i + 1, -h / 2), (2 * i + 2, 1), (2 * i + 3, -h / 2)], [0, 0], (drift * h ** 3 / 12) ** .5)
    found = np.linalg.lstsq(np.array(rows), np.array(right), rcond=None)[0]
    return {t: found[2 * at[t]] + places[0] for t in wanted}


def track(seed, n, start):
    rng = np.random.default_rng(seed)
    seconds = start + np.cumsum(rng.choice([0.25, 0.9, 1.0, 1.1, 7.0, 120.0], n))
    return [round(float(s), 3) for s in seconds], [(50 + float(a), 7 + float(b)) for a, b in np.cumsum(rng.normal(0, 1e-4, (n, 2)), axis=0)]


@pytest.mark.parametrize("block_s", [3, 60, 600])
def test_blocks_equal_one_dense_solution(spark, monkeypatch, block_s):
    monkeypatch.setattr(smoothing, "BLOCK_US", block_s * 1_000_000)
    tracks = [("A", *track(1, 40, 0)), ("B", *track(2, 25, 0)), ("B", *track(3, 5, 9000)), ("C", [4.25], [(1.0, 2.0)]), ("D", [4.2], [(1.0, 2.0)])]
    rows = [(v, START + dt.timedelta(seconds=s), *p, None, None) for v, seconds, places in tracks for s, p in zip(seconds, places)]
    odd = [(None, START, 1.0, 1.0, None, None), ("A", START, 0.0, 0.0, None, None), ("A", START, None, None, None, None),
           ("A", START, float("nan"), 1.0, None, None), ("D", rows[-1][1], 1.5, 0.0, None, None), rows[0]]
    log = spark.createDataFrame(rows + odd, SCHEMA)
    got = {(r["vehicle_id"], round((r["ts"] - START).total_seconds(), 3)): (r["lat"], r["lon"])
           for r in smoothing.interpolate_gps_tracks(log).collect()}
    seen = 0
    for vehicle, seconds, places in tracks:
        whole = [k / 10 for k in range(int(np.ceil(round(seconds[0] * 10, 6))), int(round(seconds[-1] * 10, 6)) + 1)]
        seen += len(whole)
        assert all((vehicle, t) in got for t in whole)
        some = whole[::max(len(whole) // 60, 1)]
        for t, place in (dense(seconds, places, some) if some else {}).items():
            assert got[vehicle, t] == pytest.approx(place, abs=1e-9), (vehicle, t)
    assert len(got) == seen


def test_an_empty_log_has_no_positions(spark):
    assert smoothing.interpolate_gps_tracks(spark.createDataFrame([], SCHEMA)).collect() == []
