"""From raw documents to packed training sequences, in five steps.

Each step takes the documents that the one before it kept, and is written before the next one
reads it, so a failed run loses one step at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelake.llm import exact_dedup, minhash, mixing, packing, quality
from drivelake.llm.common import read_table, staged
from drivelake.llm.queries import usable, vocabulary

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in ``gone``."""
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return _without(docs, quality.judged(docs, usable(read_table(spark, folder, "labels"))).where("not keep"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, by five-word shingles."""
    return _without(docs, minhash.near_duplicates(docs).where("not kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix at source weights: a document that is taken n times has n rows."""
    copies = mixing.mix(docs).where("copies > 0").select(F.col("doc_id").alias("taken_id"), F.col("copies").alias("n_taken"))
    taken = docs.select(F.struct("*").alias("doc")).join(copies, F.col("doc.doc_id") == F.col("taken_id"))
    return taken.withColumn("nth", F.explode(F.expr("sequence(1, n_taken)"))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 2,048 tokens."""
    return packing.pack(docs, vocabulary(), 2048, end_id=0)


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a warehouse folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
