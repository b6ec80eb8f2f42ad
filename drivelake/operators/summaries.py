"""Daily summaries of CAN signals that answer percentile questions without the log.

A summary is a KLL sketch: a small sample of a day's values from which any percentile can be read
with a known error, and which can be merged with other days' sketches. The log is read once per
day of data; every later question, about any range of days, reads the summary table only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelake.functions.numbers import nan_to_null

#: Sketch size. Reported percentiles are off by about 0.4 % of the values' ranks, in one
#: question of a hundred by more; a sketch takes at most some 20 KB.
SKETCH_SIZE = 800
QUANTILES = {"p50": 0.5, "p95": 0.95}


def summarise_days(can: DataFrame) -> DataFrame:
    """One summary per vehicle, exact signal and calendar day, with the count of its values.

    NULL and NaN values are left out; a day without any other value has a count of 0 and no sketch.
    Readings without a vehicle are summarised together.
    """
    v = nan_to_null("value")
    days = can.groupBy("vehicle_id", "signal", F.to_date("ts").alias("day")).agg(
        F.count(v).alias("n_values"), F.kll_sketch_agg_double(v, SKETCH_SIZE).alias("sketch"))
    return days.withColumn("sketch", F.when(F.col("n_values") > 0, F.col("sketch")))


def _merged(quantiles: Mapping[str, float]) -> tuple[list[Column], list[Column]]:
    """Aggregates that merge summaries, and the answers read from them."""
    merge = [F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_all")]
    read = [F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("_all", F.lit(q))).alias(name)
            for name, q in quantiles.items()]
    return merge, read


def percentiles_between(summaries: DataFrame, first: str, last: str,
                        quantiles: Mapping[str, float] = QUANTILES) -> DataFrame:
    """Value count and percentiles per vehicle and signal over the days ``first`` to ``last``."""
    merge, read = _merged(quantiles)
    chosen = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return chosen.groupBy("vehicle_id", "signal").agg(*merge).select("vehicle_id", "signal", "n_values", *read)


def percentile_trend(summaries: DataFrame, days: int = 7, quantiles: Mapping[str, float] = QUANTILES) -> DataFrame:
    """Per vehicle, signal and summarised day: percentiles over that day and the ``days - 1`` before.

    Each summary is sent to the days whose period holds it, so no series is gathered in one task.
    """
    merge, read = _merged(quantiles)
    own = F.col("day") == F.col("_day")
    periods = summaries.withColumn("_day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
    return (periods.groupBy("vehicle_id", "signal", F.col("_day")).agg(*merge, F.max(own).alias("_own")).where("_own")
            .select("vehicle_id", "signal", F.col("_day").alias("day"), "n_values", *read))
