"""Rolling features, daily summaries, table differences and silence alerts against plain Python."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from drivelake import schemas
from drivelake.operators import rolling, summaries, versions
from drivelake.streaming import jobs as stream_jobs

T0 = datetime(2024, 3, 4)
NAN = float("nan")


def readings(seed, n, span_s):
    """Made-up readings with repeats, missing values and shared times."""
    rng = random.Random(seed)
    rows = [(T0 + timedelta(seconds=rng.randrange(span_s * 2) / 2), rng.choice(["a", "b", None]), rng.choice(["speed", "Speed"]),
             rng.choice([None, NAN, rng.uniform(-5, 90), rng.uniform(-5, 90), 0.1])) for _ in range(n)]
    return rows + rows[:n // 10]


@pytest.mark.parametrize("length", [5, 60])
def test_rolling_features_equal_a_scan_of_every_window(spark, length):
    rows = readings(length, 500, 400)
    got = rolling.rolling_signal_features(spark.createDataFrame(rows, schemas.CAN_LOG), length).collect()
    assert len(got) == sum(r[1] is not None for r in rows)
    for r in got:
        held = [x[3] for x in rows if x[1:3] == (r["vehicle_id"], r["signal"]) and r["ts"] - timedelta(seconds=length) < x[0] <= r["ts"]
                and x[3] is not None and not math.isnan(x[3])]
        n, mean = len(held), sum(held) / len(held) if held else None
        std = math.sqrt(sum((x - mean) ** 2 for x in held) / (n - 1)) if n > 1 else None
        assert r["n_values"] == n and (r["max"], r["min"]) == ((max(held), min(held)) if held else (None, None))
        assert r["mean"] == (None if mean is None else pytest.approx(mean, abs=1e-9))
        assert r["std"] == (None if std is None else pytest.approx(std, abs=1e-6))


def test_rolling_features_of_an_empty_log(spark):
    assert rolling.rolling_signal_features(spark.createDataFrame([], schemas.CAN_LOG)).collect() == []


def _off(values, reported, q):
    """By how much the share of values below, or at or below, the reported one misses ``q``."""
    below, upto = sum(x < reported for x in values) / len(values), sum(x <= reported for x in values) / len(values)
    return max(below - q, q - upto)


def test_summaries_answer_any_range_of_days(spark):
    rng = random.Random(3)
    rows = [(T0 + timedelta(days=d, seconds=i), "a", "speed", rng.gauss(d * 10, 5)) for d in (0, 1, 2, 6, 7, 20) for i in range(4000)]
    rows += [(T0 + timedelta(days=3), "a", "speed", None), (T0 + timedelta(days=30), "a", "speed", NAN), (T0, None, "speed", 4.0)]
    stored = summaries.summarise_days(spark.createDataFrame(rows, schemas.CAN_LOG)).cache()
    trend = {(r["vehicle_id"], r["day"]): r for r in summaries.percentile_trend(stored).collect()}
    assert len(trend) == 9
    assert trend[None, date(2024, 3, 4)][3:] == (1, 4.0, 4.0)
    assert trend["a", date(2024, 4, 3)][3:] == (0, None, None)
    for (vehicle, day), r in trend.items():
        held = [x[3] for x in rows if x[1] == vehicle and 0 <= (day - x[0].date()).days < 7 and x[3] is not None and x[3] == x[3]]
        assert r["n_values"] == len(held)
        if held:
            assert r["p50"] in held and _off(held, r["p50"], 0.5) <= 0.01 and _off(held, r["p95"], 0.95) <= 0.01
    [r] = summaries.percentiles_between(stored, "2024-03-05", "2024-03-10", {"p10": 0.1}).collect()
    held = [x[3] for x in rows if x[1] == "a" and 1 <= (x[0] - T0).days <= 6 and x[3] is not None]
    assert r["n_values"] == len(held) and _off(held, r["p10"], 0.1) <= 0.01


def _key(row):
    ts, vehicle, signal, value = row
    return ts, vehicle, signal, "nan" if value is not None and math.isnan(value) else value


def test_differences_are_the_rows_with_other_numbers_of_copies(spark):
    before = readings(1, 300, 50) + [(T0, "z", "speed", -0.0), (T0, "y", "speed", 1.0), (T0, "y", "speed", 1.0)]
    after = before[40:-3] + readings(2, 20, 50) + [(T0, "z", "speed", 0.0), (T0, "y", "speed", 2.0), (T0, "y", "speed", 2.0)]
    a, b = (spark.createDataFrame(rows, schemas.CAN_LOG) for rows in (before, after))
    old, new = Counter(map(_key, before)), Counter(map(_key, after))
    want = {k: (old[k], new[k]) for k in old | new if old[k] != new[k]}

    def found(x, y):
        return {_key(r[:4]): tuple(r[4:]) for r in versions.table_version_diff(x, y).collect()}

    assert found(a, b) == want
    assert found(b, a) == {k: (n, o) for k, (o, n) in want.items()}
    assert found(a, a.orderBy("value")) == {}
    assert sum(n for _, n in found(a.limit(0), b).values()) == len(after)


def test_each_silence_is_reported_once_across_restarts(spark, tmp_path):
    hour, day = timedelta(hours=1), timedelta(days=1)
    tick = timedelta(microseconds=1)
    sent = {"steady": [T0 + i * 20 * hour for i in range(12)],
            "exact": [T0, T0 + day, T0 + 2 * day + tick, T0 + 9 * day],  # one day is no silence yet, a little more is
            "lost": [T0 + hour], "late": [T0, T0 + 30 * hour, T0 + 15 * hour], None: [T0 + 10 * day]}
    rows = sorted(((t, v) for v, times in sent.items() for t in times), key=lambda r: r[0])
    can, gps = tmp_path / "can", tmp_path / "gps"
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    late = (T0 + 15 * hour, "late")
    early = [r for r in rows if r[0] <= T0 + 30 * hour and r != late]
    later = [late, *[r for r in rows if r[0] > T0 + 30 * hour]]
    counts = []
    for name, part in (("1", early), ("2", later), ("3", later[-3:])):
        spark.createDataFrame([(t, v, "speed", 1.0) for t, v in part[::2]], schemas.CAN_LOG).coalesce(1).write.parquet(str(can / name))
        spark.createDataFrame([(t, v, None, None, None, None) for t, v in part[1::2]], schemas.GPS_LOG).coalesce(1).write.parquet(str(gps / name))
        alerts = stream_jobs.silent_vehicle_alerts(spark, str(can / "*" / "*.parquet"), str(gps / "*" / "*.parquet"), sink, ckpt)
        counts.append(alerts.count())
    newest, want = max(t for t, _ in rows), defaultdict(list)
    for v, times in sent.items():
        times = sorted(times)
        for t, following in zip(times, [*times[1:], newest - day]):
            if v and following - t > day:
                want[v].append(t)
    got = defaultdict(list)
    for r in alerts.orderBy("silent_since").collect():
        got[r["vehicle_id"]].append(r["silent_since"])
    assert got == want and counts[0] == 0 and counts[1] == counts[2]
