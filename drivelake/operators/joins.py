"""Join with an aggregate-sized table whose real size decides how the join runs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` with ``small``, a table of one row per vehicle, recording or window.

    ``small`` is computed once and cached, so Spark plans the join with its measured size
    instead of an estimate: under ``spark.sql.autoBroadcastJoinThreshold`` bytes it is
    broadcast and ``big`` is never shuffled. Above that, both sides are shuffled and adaptive
    execution splits skewed partitions.
    """
    small = small.cache()
    small.count()
    return big.join(small, on, how)
