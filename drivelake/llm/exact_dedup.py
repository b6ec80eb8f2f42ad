"""Exact duplicates by a tree of merges over sorted runs of digests.

Every text becomes a digest of a few bytes. The documents are dealt into runs, and each run is
sorted by digest and reduced to one row per text with its smallest identifier. In every round
``FAN_IN`` neighbouring runs exchange and merge, until one run is left; it is spread over all
tasks by digest. A text with very many copies is reduced in each run first, so no task receives
all of them, and the outcome travels back by run for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelake.llm.common import staged, texts_of

RUNS, FAN_IN = 256, 16


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def merged(runs: DataFrame, *keys: str) -> DataFrame:
    """One row per run and text: the smallest document, and the number of copies.

    The smallest of a struct is found by sorting, so tasks send and merge sorted runs. Digest
    and length together stand for the text: documents of different length never merge.
    """
    return runs.groupBy(*keys, "digest", "n_bytes").agg(
        F.min("least").alias("least"), F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after :func:`normalised`; a NULL text is empty, and
    empty texts equal each other. Of equal texts the smallest ``doc_id`` stays. Rows that repeat
    a ``doc_id`` with the same text each count in ``group_size`` and stay or go together. An
    empty table gives no rows. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    text = normalised(F.col("text"))
    digests = staged(texts_of(docs).select("doc_id", text.alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes"),
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run")), "digests")
    level = first = staged(merged(digests.withColumns(
        {"least": F.struct("doc_id"), "copies": F.lit(1).cast("long")}), "run"), "digest-runs")
    left = runs
    while left > 1:
        level = merged(level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")), "run")
        left = -(-left // fan_in)
    repeated = level.where("copies > 1").select(
        "digest", "n_bytes", F.col("least.doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    back = first.select("run", "digest", "n_bytes").join(repeated, ["digest", "n_bytes"])
    return digests.join(back, ["run", "digest", "n_bytes"], "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
