"""Search in the signals themselves: where a log comes closest to a sketched course of values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.functions.numbers import nan_to_null
from drivelake.functions.timecols import epoch_seconds, ntz_from_seconds

#: Braking from 60 km/h to a stop in half a minute, one value per second.
BRAKING = tuple(range(60, 0, -2))
#: Shortest piece of a series that is searched at once, in seconds.
PIECE_S = 3600


def closest_stretch(seconds: np.ndarray, values: np.ndarray, pattern: np.ndarray) -> tuple[int, float] | None:
    """First second and distance of the stretch that is closest to ``pattern``, or ``None``.

    ``seconds`` ascend without repeats. Only runs of consecutive seconds count. The distance is
    the root of the mean squared difference; of equal ones the earliest stretch wins.
    """
    size = len(pattern)
    if len(seconds) < size:
        return None
    starts = np.flatnonzero(seconds[size - 1:] - seconds[:len(seconds) - size + 1] == size - 1)
    if not len(starts):
        return None
    squares = np.zeros(len(starts))
    for at, wanted in enumerate(pattern):
        squares += (values[starts + at] - wanted) ** 2
    best = int(np.argmin(np.where(np.isnan(squares), np.inf, squares)))
    return int(seconds[starts[best]]), float(np.sqrt(squares[best] / size))


def find_signal_pattern(can: DataFrame, signal: str = "speed", pattern: Sequence[float] = BRAKING) -> DataFrame:
    """Per vehicle, ``start_ts`` and ``distance`` of the stretch of ``signal`` closest to ``pattern``.

    The pattern has one value per second. The log's value in a second is the mean of its readings
    then, repeats included; NULL and NaN readings don't count. A stretch may start at any second,
    but every second of it needs a value. Vehicles without such a stretch give no row, nor do
    readings without a vehicle.

    Time is cut into pieces at least as long as the pattern. The first seconds of a piece are also
    given to the one before it, which thus sees every stretch that starts in it. So a vehicle with a
    long log is searched by many tasks, and only the best stretch of each piece is compared.
    """
    if not len(pattern):
        raise ValueError("the pattern needs at least one value")
    wanted = np.asarray(pattern, dtype=np.float64)
    reach = len(wanted) - 1
    length = max(PIECE_S, len(wanted))

    @F.pandas_udf("start long, distance double")
    def closest(seconds: pd.Series, values: pd.Series) -> pd.DataFrame:
        found = [closest_stretch(s, v, wanted) or (None, None) for s, v in zip(seconds, values)]
        return pd.DataFrame({"start": pd.array([s for s, _ in found], dtype="Int64"),
                             "distance": pd.array([d for _, d in found], dtype="Float64")})

    value, second = nan_to_null("value"), F.col("second")
    means = (can.where((F.col("signal") == signal) & F.col("vehicle_id").isNotNull() & value.isNotNull())
             .groupBy("vehicle_id", epoch_seconds("ts").alias("second")).agg(F.avg("value").alias("mean"))
             .where(second.isNotNull()))
    pieces = (means.withColumn("piece", F.explode(F.array_distinct(F.array(
                  F.floor(second / length), F.floor((second - reach) / length)))))
              .groupBy("vehicle_id", "piece").agg(F.sort_array(F.collect_list(F.struct("second", "mean"))).alias("course"))
              .withColumn("found", closest(F.col("course.second"), F.col("course.mean"))))
    best = (pieces.where("found.start is not null").groupBy("vehicle_id")
            .agg(F.min(F.struct("found.distance", "found.start")).alias("best")))
    return best.select("vehicle_id", ntz_from_seconds(F.col("best.start")).alias("start_ts"),
                       F.col("best.distance").alias("distance"))
