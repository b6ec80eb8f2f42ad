"""Smoothed positions between GPS fixes, by a Kalman model that works in blocks.

A vehicle moves at a velocity that drifts at random, and fixes measure its position. The best
estimate at any time depends on all fixes of a track, earlier and later ones. Fixes are taken
in blocks of a few minutes. Each block is first reduced to a summary of fixed size: how the
state at its end follows from the state before it, and what its fixes tell about that. The
summaries are combined in order, so each block learns what all others say about its two ends.
All blocks are then finished independently, however long a track is.

A summary is a tuple of stacked 2 x 2 matrices (``a, b, c, e, j``). Given the state x before, the
state at the end has mean ``a x + b`` and variance ``c``; the fixes weigh x by ``e`` and ``j``, the
information vector and matrix. ``b`` and ``e`` have one column for latitude and one for longitude.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.functions.timecols import epoch_micros, ntz_from_micros
from drivelake.operators import sequences
from drivelake.operators.tracks import positioned, seconds_between
from drivelake.session import ship_package

Summary = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
#: Length of a block, and the spacing of the output, in microseconds.
BLOCK_US, STEP_US = 600_000_000, 100_000
ONE = np.eye(2)


def combined(first: Summary, then: Summary) -> Summary:
    """The summary of two stretches of fixes that follow each other."""
    (a, b, c, e, j), (a2, b2, c2, e2, j2) = first, then
    onward = a2 @ np.linalg.inv(ONE + c @ j2)
    back = a.mT @ np.linalg.inv(ONE + j2 @ c)
    return (onward @ a, onward @ (b + c @ e2) + b2, onward @ c @ a2.mT + c2,
            back @ (e2 - j2 @ b) + e, back @ j2 @ a + j)


class Motion:
    """The model: drift of the velocity, error of a fix, and spread of the first velocity, as variances."""

    def __init__(self, drift: float, error: float, first_velocity: float):
        self.drift, self.error, self.first_velocity = drift, error, first_velocity

    def step(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How the state moves on in ``gap`` seconds, and the variance that this adds."""
        move = np.broadcast_to(ONE, (len(gap), 2, 2)).copy()
        move[:, 0, 1] = gap
        noise = self.drift * np.stack([gap ** 3 / 3, gap ** 2 / 2, gap ** 2 / 2, gap], axis=1).reshape(-1, 2, 2)
        return move, noise

    def fix(self, gap: np.ndarray, place: np.ndarray) -> Summary:
        """The summary of one fix at ``place``, ``gap`` seconds after the last; NaN starts a track."""
        new = np.isnan(gap)
        move, noise = self.step(np.where(new, 0.0, gap))
        spread = noise[:, 0, 0] + self.error
        gain = noise[:, :, :1] / spread[:, None, None]
        keep = np.broadcast_to(ONE, move.shape).copy()
        keep[:, :, :1] -= gain
        seen = move[:, :1, :].mT / spread[:, None, None]
        place = place[:, None, :]
        a, b, c, e, j = keep @ move, gain @ place, keep @ noise, seen @ place, seen @ move[:, :1, :]
        a[new], e[new], j[new] = 0, 0, 0
        b[new] = np.concatenate([place, np.zeros_like(place)], axis=1)[new]
        c[new] = np.diag([self.error, self.first_velocity])
        return a, b, c, e, j


def _stacked(blocks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fixes as arrays with a row per block, longest first: order, sizes, times and (gap, lat, lon)."""
    sizes = blocks["fixes"].value_lengths().to_numpy()
    flat, ends = blocks["fixes"].flatten(), np.cumsum(sizes)
    order = np.argsort(-sizes, kind="stable")
    row, column = np.repeat(np.argsort(order), sizes), np.arange(len(flat)) - np.repeat(ends - sizes, sizes)
    times = np.zeros((len(sizes), sizes.max()), np.int64)
    values = np.zeros((*times.shape, 3))
    times[row, column] = flat.field("at").to_numpy()
    values[row, column] = np.stack([flat.field(f).to_numpy(zero_copy_only=False) for f in ("gap", "lat", "lon")], axis=1)
    return order, sizes[order], times, values


def _filtered(model: Motion, sizes: np.ndarray, values: np.ndarray, start: Summary | None):
    """The summary up to each fix, for all blocks that have that many."""
    held = start
    for k in range(values.shape[1]):
        n = np.count_nonzero(sizes > k)
        fix = model.fix(values[:n, k, 0], values[:n, k, 1:])
        held = fix if held is None else combined(tuple(x[:n] for x in held), fix)
        yield held


def _packed(summary: Summary) -> np.ndarray:
    return np.concatenate([x.reshape(-1, 4) for x in summary], axis=1)


def _unpacked(rows: np.ndarray) -> Summary:
    return tuple(rows[:, 4 * k:4 * k + 4].reshape(-1, 2, 2) for k in range(5))


def _surroundings(blocks: pd.DataFrame) -> pd.DataFrame:
    """For each block of a vehicle, what the blocks before and after it say about its ends."""
    blocks = blocks.sort_values("block")
    own = np.stack(blocks["summary"])
    around = np.zeros((len(own), 20))
    before = after = _unpacked(np.concatenate([ONE.ravel(), np.zeros(16)])[None])
    for k in range(len(own)):
        around[k, :12] = _packed(before)[0, :12]
        before = combined(before, _unpacked(own[k:k + 1]))
    for k in reversed(range(len(own))):
        around[k, 12:] = _packed(after)[0, 12:]
        after = combined(_unpacked(own[k:k + 1]), after)
    return pd.DataFrame({"vehicle_id": blocks["vehicle_id"], "block": blocks["block"], "around": list(around)})


def _positions(model: Motion, sizes: np.ndarray, times: np.ndarray, values: np.ndarray, around: np.ndarray):
    """Row of the block, time and position of every whole step that a block's fixes cover."""
    a, b, c, later, weight = _unpacked(around)
    # What lies before a block is known as a state, so nothing depends on an earlier one.
    start = (np.zeros_like(a), b, c, np.zeros_like(later), np.zeros_like(weight))
    states = [(b, c), *[(x[1], x[2]) for x in _filtered(model, sizes, values, start)]]
    state = np.empty_like(b)
    for k in reversed(range(values.shape[1])):
        n, more = np.count_nonzero(sizes > k), np.count_nonzero(sizes > k + 1)
        mean, spread = states[k + 1]
        last = slice(more, n)
        state[last] = np.linalg.inv(ONE + spread[last] @ weight[last]) @ (mean[last] + spread[last] @ later[last])
        gap = values[:n, k, 0]
        new = np.isnan(gap)
        gap = np.where(new, 0.0, gap)
        move, noise = model.step(gap)
        mean, spread = states[k][0][:n], states[k][1][:n]
        # A new track says nothing about the one before; adding to the variance keeps the matrix regular.
        ahead = move @ spread @ move.mT + noise + np.where(new, 1.0, 0.0)[:, None, None] * ONE
        earlier = mean + spread @ move.mT @ np.linalg.inv(ahead) @ (state[:n] - move @ mean)
        earlier[new] = mean[new]
        now = times[:n, k]
        since = now - np.round(gap * 1e6).astype(np.int64)
        first = np.where(new, -(-now // STEP_US), since // STEP_US + 1)
        count = np.maximum(now // STEP_US - first + 1, 0)
        row = np.repeat(np.arange(n), count)
        at = (np.repeat(first - np.cumsum(count) + count, count) + np.arange(len(row))) * STEP_US
        # Between two states, the expected path is the cubic that fits both.
        length = np.where(new, 1.0, gap)[row][:, None]
        s = np.where(new[row], 1.0, (at - since[row]) / 1e6 / length[:, 0])[:, None]
        p, v, q, w = earlier[row, 0], earlier[row, 1] * length, state[row, 0], state[row, 1] * length
        yield row, at, (1 - s) ** 2 * ((1 + 2 * s) * p + s * v) + s ** 2 * ((3 - 2 * s) * q - (1 - s) * w)
        state[:n] = earlier


def interpolate_gps_tracks(gps: DataFrame, drift: float = 1e-10, error: float = 1e-10,
                           first_velocity: float = 1e-7, gap_s: float = 300.0) -> DataFrame:
    """Positions at 10 Hz along every track: ``vehicle_id``, ``ts``, ``lat``, ``lon``.

    A track is a run of a vehicle's valid fixes without a gap over ``gap_s`` seconds. There is one
    row per whole tenth of an epoch second from its first fix to its last, both included, with the
    position to be expected from all its fixes. Latitude and longitude are smoothed separately, in
    degrees: the velocity drifts by white noise of intensity ``drift``, a fix has the variance
    ``error``, and the first velocity has mean 0 and variance ``first_velocity``.

    Fixes without a vehicle or position count as absent, as do NaN and (0, 0). Of fixes at the same
    time, the one with the smallest latitude, then longitude, counts. An empty log gives no rows.
    """
    ship_package(gps.sparkSession)
    model = Motion(drift, error, first_velocity)
    fixes = positioned(gps).groupBy("vehicle_id", "ts").agg(F.min(F.struct("lat", "lon")).alias("place"))
    fixes = sequences.with_previous(fixes, ["vehicle_id"], "ts", F.floor(epoch_micros("ts") / BLOCK_US))
    gap = seconds_between(F.col("previous"), F.col("ts"))
    fix = F.struct(epoch_micros("ts").alias("at"), F.when(gap <= gap_s, gap).otherwise(F.lit(float("nan"))).alias("gap"),
                   F.col("place.lat").cast("double").alias("lat"), F.col("place.lon").cast("double").alias("lon"))
    blocks = fixes.groupBy("vehicle_id", F.col("bucket").alias("block")).agg(F.sort_array(F.collect_list(fix)).alias("fixes"))

    def summarise(batches):
        for b in batches:
            if b.num_rows:
                order, sizes, _, values = _stacked(b)
                rows = np.empty((len(order), 20))
                for k, held in enumerate(_filtered(model, sizes, values, None)):
                    done = slice(np.count_nonzero(sizes > k + 1), len(held[0]))
                    rows[order[done]] = _packed(tuple(x[done] for x in held))
                yield pa.RecordBatch.from_arrays([b["vehicle_id"], b["block"], pa.array(list(rows))],
                                                 ["vehicle_id", "block", "summary"])

    def finish(batches):
        for b in batches:
            if b.num_rows:
                order, sizes, times, values = _stacked(b)
                around = np.stack(b["around"].to_numpy(zero_copy_only=False))[order]
                for row, at, place in _positions(model, sizes, times, values, around):
                    yield pa.RecordBatch.from_arrays(
                        [b["vehicle_id"].take(pa.array(order[row])), pa.array(at), *map(pa.array, place.T.copy())],
                        ["vehicle_id", "at", "lat", "lon"])

    summaries = blocks.mapInArrow(summarise, "vehicle_id string, block long, summary array<double>")
    around = summaries.groupBy("vehicle_id").applyInPandas(
        _surroundings, "vehicle_id string, block long, around array<double>")
    found = blocks.join(around, ["vehicle_id", "block"]).mapInArrow(finish, "vehicle_id string, at long, lat double, lon double")
    return found.select("vehicle_id", ntz_from_micros(F.col("at")).alias("ts"), "lat", "lon")
