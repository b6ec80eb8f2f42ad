"""What a change did to a table: the rows that one version has and another lacks.

Both versions are first reduced to a digest per piece (by default a vehicle's day). Only pieces
whose digests differ are then compared row by row, so a reload of a few vehicles shuffles their
rows and not the whole log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelake.operators.joins import join_small

PIECE = "_piece"


def _hash(columns: Sequence[Column]) -> Column:
    """64-bit hash of values and of where they are NULL, which Spark's own hash passes over."""
    return F.xxhash64(*columns, *[c.isNull() for c in columns])


def _digests(df: DataFrame, columns: Sequence[str], side: str) -> DataFrame:
    """Row count and sums of both halves of the row hashes: the same for any order of rows."""
    h = _hash([F.col(c) for c in columns])
    return df.groupBy(PIECE).agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.sum(F.shiftrightunsigned(h, 32)).alias("high"),
        F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low")).alias(side))


def table_version_diff(before: DataFrame, after: DataFrame, pieces: Sequence[Column] | None = None) -> DataFrame:
    """Each distinct row with a different number of copies in two versions of a table.

    Returns the columns of ``before``, which ``after`` must have too, and ``copies_before`` and
    ``copies_after``, 0 where the row is absent. NULL equals NULL, NaN equals NaN and 0.0 equals
    -0.0. ``pieces`` are expressions over the columns that tell apart rows likely to change
    separately; they decide how much is compared, not what is found. A changed piece
    goes unnoticed only if its 64-bit digest stays the same by chance.
    """
    columns = before.columns
    piece = _hash(pieces or [F.col("vehicle_id"), F.to_date("ts")])
    before, after = (df.select(*columns, piece.alias(PIECE)) for df in (before, after))
    changed = (_digests(before, columns, "_b").join(_digests(after, columns, "_a"), PIECE, "full_outer")
               .where(~F.col("_b").eqNullSafe(F.col("_a"))).select(PIECE))
    tagged = (before.withColumn("_b", F.lit(1)).withColumn("_a", F.lit(0))
              .unionByName(after.withColumn("_b", F.lit(0)).withColumn("_a", F.lit(1))))
    return (join_small(tagged, changed, PIECE, "left_semi").groupBy(*columns)
            .agg(F.sum("_b").alias("copies_before"), F.sum("_a").alias("copies_after"))
            .where("copies_before != copies_after"))
