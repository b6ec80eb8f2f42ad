"""Offset between a vehicle's CAN and GPS clocks, found from the speed that both record.

The CAN speeds are moved against the GPS speeds in steps of a tenth of a second; the clocks agree
where both follow each other best. Each trip is compared in slots of ten minutes. A slot yields
only sums per step, and these add up to the correlation over the whole trip.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelake.functions.numbers import nan_to_null
from drivelake.functions.timecols import MICROS_PER_SECOND, epoch_micros, ntz_from_micros
from drivelake.operators import sequences
from drivelake.session import ship_package

STEP_US = 100_000
#: Farthest offset looked for, in steps to either side.
MAX_STEPS = 100
#: CAN speeds farther apart than this aren't interpolated.
MAX_GAP_US = 5 * MICROS_PER_SECOND
MIN_PAIRS = 60
SLOT_US = 600 * MICROS_PER_SECOND
_SUMS = ("n", "x", "y", "xx", "yy", "xy")
_ENDS = ("x_min", "x_max", "y_min", "y_max")


def _speeds(log: DataFrame, value: str) -> DataFrame:
    """The greatest speed of each vehicle and time."""
    v = nan_to_null(value)
    return (log.where(F.col("vehicle_id").isNotNull() & v.isNotNull())
            .groupBy("vehicle_id", epoch_micros("ts").alias("t")).agg(F.max(v).alias("v")))


def _slot(t: Column, length: int = SLOT_US) -> Column:
    return F.floor(t / F.lit(length))


def _compare(gps: pd.DataFrame, can: pd.DataFrame) -> pd.DataFrame:
    """Sums over the pairs of speeds in one slot, per trip and step."""
    can = can.sort_values("t")
    times, speeds = can["t"].to_numpy(), can["v"].to_numpy()
    out = []
    if len(times):
        steps = np.arange(-MAX_STEPS, MAX_STEPS + 1)
        for start, trip in gps.groupby("start"):
            wanted = trip["t"].to_numpy()[:, None] + steps * STEP_US
            before, after = np.searchsorted(times, wanted, "right") - 1, np.searchsorted(times, wanted, "left")
            inside = (before >= 0) & (after < len(times))
            before, after = np.where(inside, before, 0), np.where(inside, after, 0)
            gap = times[after] - times[before]
            inside &= gap <= MAX_GAP_US
            y = speeds[before] + (speeds[after] - speeds[before]) * ((wanted - times[before]) / np.maximum(gap, 1))
            x = np.broadcast_to(trip["v"].to_numpy()[:, None], y.shape)
            sums = {name: np.where(inside, values, 0).sum(0) for name, values in
                    zip(_SUMS, (np.ones(y.shape), x, y, x * x, y * y, x * y))}
            ends = {f"{name}_{end}": pick(np.where(inside, values, none), axis=0) for name, values in (("x", x), ("y", y))
                    for end, pick, none in (("min", np.min, np.inf), ("max", np.max, -np.inf))}
            out.append(pd.DataFrame({"vehicle_id": trip["vehicle_id"].iloc[0], "start": start, "step": steps, **sums, **ends}))
    columns = ["vehicle_id", "start", "step", *_SUMS, *_ENDS]
    return pd.concat(out)[columns] if out else pd.DataFrame(columns=columns)


def clock_offset_by_trip(gps: DataFrame, can: DataFrame, gap_s: float = 300.0) -> DataFrame:
    """Per trip, the time by which the CAN clock is ahead of the GPS clock (negative: behind).

    A trip ends where the next GPS speed is more than ``gap_s`` seconds later. ``score`` is the
    correlation of both speeds at ``offset_s``; among equal ones the offset nearest to 0 is taken,
    then the negative one. Trips have no row where no offset has 60 pairs of speeds
    that vary on both sides. Only the CAN signal named exactly ``speed`` counts.
    """
    ship_package(gps.sparkSession)
    hour = _slot(F.col("t"), 3600 * MICROS_PER_SECOND)
    fixes = sequences.with_previous(_speeds(gps, "speed"), ["vehicle_id"], "t", hour)
    begins = F.col("previous").isNull() | (F.col("t") - F.col("previous") > F.lit(round(gap_s * MICROS_PER_SECOND)))
    fixes = fixes.withColumn("_begin", F.when(begins, F.col("t")))
    fixes = sequences.running_max_before(fixes, ["vehicle_id"], "t", "_begin", hour, "_earlier")
    fixes = fixes.select("vehicle_id", "t", "v", F.coalesce("_begin", "_earlier").alias("start"), _slot(F.col("t")).alias("slot"))

    # A slot also needs the CAN speeds shortly before and after it.
    reach = MAX_STEPS * STEP_US + MAX_GAP_US
    slots = F.array_distinct(F.array(*[_slot(F.col("t") + F.lit(d)) for d in (-reach, 0, reach)]))
    readings = _speeds(can.where(F.col("signal") == "speed"), "value").withColumn("slot", F.explode(slots))

    schema = "vehicle_id string, start long, step int, " + ", ".join(f"{c} double" for c in (*_SUMS, *_ENDS))
    parts = fixes.groupBy("vehicle_id", "slot").cogroup(readings.groupBy("vehicle_id", "slot")).applyInPandas(_compare, schema)
    n, x, y, xx, yy, xy = (F.col(c) for c in _SUMS)
    spread = F.sqrt(F.greatest(n * xx - x * x, F.lit(0.0))) * F.sqrt(F.greatest(n * yy - y * y, F.lit(0.0)))
    scored = (parts.groupBy("vehicle_id", "start", "step")
              .agg(*[F.sum(c).alias(c) for c in _SUMS],
                   *[(F.min if c.endswith("min") else F.max)(c).alias(c) for c in _ENDS])
              .where((n >= MIN_PAIRS) & (F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max")))
              .withColumn("score", F.try_divide(n * xy - x * y, spread)).where("score is not null"))
    # Scores that differ by rounding only are equal.
    rank = F.struct(F.round("score", 12), -F.abs("step"), -F.col("step"))
    return (scored.groupBy("vehicle_id", "start").agg(F.max_by(F.struct("step", "score"), rank).alias("best"))
            .select("vehicle_id", ntz_from_micros(F.col("start")).alias("start_ts"),
                    (F.col("best.step") / F.lit(10.0)).alias("offset_s"), F.col("best.score").alias("score")))
