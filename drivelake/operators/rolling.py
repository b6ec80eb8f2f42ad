"""Rolling statistics over the time up to every reading.

Time is cut into blocks as long as the window. A window then consists of the end of one block and
the start of the next, so it is put together from two running totals: one from a block's start
forwards, one from its end backwards. Each reading is added twice, however many windows hold it,
and no task needs more than one series' readings of two blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelake.functions.numbers import nan_to_null
from drivelake.functions.timecols import MICROS_PER_SECOND, epoch_micros

#: Spreads below this are rounding noise.
STD_FLOOR = 1e-6


def rolling_signal_features(can: DataFrame, length_s: float = 60.0) -> DataFrame:
    """Each reading of a known vehicle with the statistics of its signal over the last ``length_s``.

    The window of a reading holds all rows of its vehicle and exact signal that are later than
    ``ts - length_s`` and not later than ``ts``, itself and its repeats included. ``n_values``
    counts those that are neither NULL nor NaN; ``mean``, ``std`` (sample), ``max`` and ``min`` are
    NULL where there are too few. Repeated rows are returned as often as they occur.
    """
    length = round(length_s * MICROS_PER_SECOND)
    series = ["vehicle_id", "signal", "_block"]
    t = F.col("_t")
    rows = (can.where(F.col("vehicle_id").isNotNull()).select("ts", "vehicle_id", "signal", "value")
            .withColumn("_t", epoch_micros("ts"))
            .withColumn("_own_block", ((t - F.pmod(t, F.lit(length))) / F.lit(length)).cast("long"))
            # Every row also serves the windows of the next block, as part of their earlier half.
            .withColumn("_early", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("_block", F.col("_own_block") + F.col("_early")).drop("_own_block")
            .repartition(*series))

    # Own rows add up from the block's start on, earlier ones from their block's end backwards.
    running = (Window.partitionBy(*series, "_early").orderBy(F.when(F.col("_early") == 0, t).otherwise(-t))
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    v = nan_to_null("value")
    rows = rows.withColumn("_part", F.struct(
        F.count(v).over(running).alias("n"), F.avg(v).over(running).alias("mean"),
        F.var_pop(v).over(running).alias("var"), F.max(v).over(running).alias("max"),
        F.min(v).over(running).alias("min")))

    # The earlier half of a window starts at the first row later than its start: seen from the
    # block's end, the last one whose time plus the length is still later than the reading.
    expires = t + F.col("_early") * F.lit(length)
    passed = (Window.partitionBy(*series).orderBy(expires.desc(), "_early")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_rest", F.last(F.when(F.col("_early") == 1, F.col("_part")), ignorenulls=True).over(passed))

    a, b = F.col("_part"), F.col("_rest")
    na, nb = a["n"], F.coalesce(b["n"], F.lit(0))
    n = na + nb
    mean_a, mean_b = F.coalesce(a["mean"], b["mean"]), F.coalesce(b["mean"], a["mean"])
    squares = (na * F.coalesce(a["var"], F.lit(0.0)) + nb * F.coalesce(b["var"], F.lit(0.0))
               + F.pow(mean_a - mean_b, 2) * F.try_divide(na * nb, n))
    std = F.when(n > 1, F.sqrt(F.try_divide(squares, n - 1)))
    return rows.where("_early = 0").select(
        "ts", "vehicle_id", "signal", "value", n.alias("n_values"),
        F.try_divide(na * mean_a + nb * mean_b, n).alias("mean"),
        F.when(std < STD_FLOOR, F.lit(0.0)).otherwise(std).alias("std"),
        F.greatest(a["max"], b["max"]).alias("max"), F.least(a["min"], b["min"]).alias("min"))
