"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.llm.common import staged


def _starred(edges: DataFrame, larger: bool) -> DataFrame:
    """Each node hands its larger (or its smaller) neighbours to the smallest node it knows."""
    both = edges.union(edges.select("v", "u")) if larger else edges
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))
    told = both.join(least, "u")
    if larger:
        told = told.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        told = told.select(F.col("v").alias("u"), F.col("least").alias("v")).union(
            least.select("u", F.col("least").alias("v")))
    return told.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every node of the edges ``u``, ``v``.

    The smallest member is its own component. Alternating star steps shorten all paths at
    once, so the number of rounds grows with the logarithm of the longest path. Each round is
    written to the shared folder.
    """
    edges = staged(edges.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "edges")
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
        edges = staged(_starred(_starred(edges, True), False), "edges")
    found = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return found.union(found.select(F.col("component").alias("id"), "component").distinct())
