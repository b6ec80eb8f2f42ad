"""Passages that repeat across documents, found through difference-cover anchors.

Short runs of words are hashed only at positions that belong to a difference cover modulo
``PERIOD``. Whatever the distance between two equal passages, some offset within one period
is a cover position in both, so every long match shares an anchor. Only around shared
anchors are full windows compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from drivelake.llm.common import staged, texts_of, window_hashes, word_hashes

#: A difference cover: every distance modulo PERIOD is a difference of two members.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
LONGS = pa.list_(pa.int64())


def anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The hashes of the runs that start at cover positions, from the hashes of a text's words."""
    if len(words) < window:
        return np.empty(0, np.uint64)
    runs = window_hashes(words, window - PERIOD + 1)
    return runs[np.isin(np.arange(len(runs)) % PERIOD, COVER)]


def _sha256(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _lists(owner: np.ndarray, values: np.ndarray, n: int, kind=LONGS) -> pa.Array:
    """``values`` as one list per owner, 0 to n - 1; owners ascend."""
    ends = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind.value_type))


def settled(doc_ids: np.ndarray, hashes: list[np.ndarray]) -> list[pa.Array]:
    """Compare the documents of one batch, so that a hash leaves the batch once at most.

    Gives three lists per document: ``later``, hashes that a smaller document of the batch has
    too; ``first``, all others; and ``shared``, those of ``first`` that a larger document has.
    """
    n = len(hashes)
    row = np.repeat(np.arange(n), [len(h) for h in hashes])
    every = np.concatenate([np.empty(0, np.uint64), *hashes]).view(np.int64)
    order = np.lexsort((row, doc_ids[row], every))
    every, row = every[order], row[order]
    new = np.r_[True, every[1:] != every[:-1]][:len(every)]
    heads = np.flatnonzero(new)
    least = doc_ids[row[heads]][np.cumsum(new) - 1] if len(heads) else doc_ids[row]
    later = doc_ids[row] > least
    repeated = np.logical_or.reduceat(later, heads) if len(heads) else new
    out = []
    for chosen in (later, heads, heads[repeated]):
        at = np.argsort(row[chosen], kind="stable")
        out.append(_lists(row[chosen][at], every[chosen][at], n))
    return out


def _anchored(docs: DataFrame, window: int) -> DataFrame:
    """Per document its number of words, the digest of all of them, and its anchors."""

    def read(batches):
        for b in batches:
            n, digests, found = [], [], []
            for text in b["text"].to_pylist():
                words = text.encode().split()
                n.append(len(words))
                digests.append(_sha256(words))
                found.append(anchors(word_hashes(words), window))
            ids = b["doc_id"].cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(digests, pa.string()), *settled(ids.to_numpy(False), found)],
                ["doc_id", "n_words", "text_sha256", "later", "first", "shared"])

    return texts_of(docs).mapInArrow(
        read, "doc_id long, n_words long, text_sha256 string, later array<long>, first array<long>, shared array<long>")


def _windows(suspects: DataFrame, window: int) -> DataFrame:
    """The hashes of all windows that contain one of the anchors ``marks``."""

    def read(batches):
        for b in batches:
            found = []
            for text, marks in zip(b["text"].to_pylist(), b["marks"]):
                words = word_hashes(text.encode().split())
                own = anchors(words, window)
                runs = np.arange(len(words))
                at = runs[np.isin(runs % PERIOD, COVER)][:len(own)][np.isin(own, marks.values.to_numpy().view(np.uint64))]
                near = np.zeros(len(words) + 1, np.int64)
                np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
                np.add.at(near, at + 1, -1)
                every = window_hashes(words, window)
                found.append(every[np.cumsum(near)[:len(every)] > 0])
            ids = b["doc_id"].cast(pa.int64())
            yield pa.RecordBatch.from_arrays([ids, *settled(ids.to_numpy(False), found)[:2]],
                                             ["doc_id", "later", "first"])

    return suspects.mapInArrow(read, "doc_id long, later array<long>, first array<long>")


def _trimmed(repeats: DataFrame, window: int) -> DataFrame:
    """What is left of each text without the words of the windows ``gone``."""

    def read(batches):
        for b in batches:
            rows = []
            for text, gone in zip(b["text"].to_pylist(), b["gone"]):
                words = text.encode().split()
                at = np.flatnonzero(np.isin(window_hashes(word_hashes(words), window),
                                            gone.values.to_numpy().view(np.uint64)))
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
                left = (np.cumsum(change)[:-1] == 0).tolist()
                kept = [w for w, stays in zip(words, left) if stays]
                rows.append((_sha256(words), len(words) - len(kept), _sha256(kept), b" ".join(kept).decode()))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.string(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].cast(pa.int64()), *[pa.array(c, t) for c, t in zip(columns, kinds)]],
                ["doc_id", "text_sha256", "n_removed", "kept_sha256", "kept_text"])

    return repeats.mapInArrow(
        read, "doc_id long, text_sha256 string, n_removed long, kept_sha256 string, kept_text string")


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every passage of ``window`` or more words that an earlier document also has.

    For each row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words,
    joined by one space) and ``kept_text``, which is NULL where nothing was removed. Words are
    separated by ASCII white space and compared unchanged. A word goes if any window over it
    also starts in a document with a smaller ``doc_id``. All windows are judged on the input.
    A NULL text has no words. Repeats within one document stay. Rows that repeat a ``doc_id``
    count as one document. ``window`` must exceed ``PERIOD``.

    Copies of a whole text lose all their words at once and are not searched. Each batch of
    documents is compared within itself first, so a passage that very many documents share
    sends one row per batch.
    """
    if window <= PERIOD:
        raise ValueError(f"window must exceed {PERIOD}")
    read = staged(_anchored(docs, window), "anchors")
    alike = Window.partitionBy("hash")
    copies = read.where(F.col("n_words") >= window).groupBy("text_sha256").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select(
        "text_sha256", F.col("a").alias("original"))

    first = read.select("doc_id", F.explode("first").alias("hash"))
    across = first.withColumn("least", F.min("doc_id").over(alike)).withColumn(
        "most", F.max("doc_id").over(alike)).where("least < most").select("doc_id", "hash")
    within = read.select("doc_id", F.explode(F.concat("later", "shared")).alias("hash"))
    marks = across.union(within).groupBy("doc_id").agg(F.collect_set("hash").alias("marks"))
    copied = read.join(copies, "text_sha256").where("doc_id > original").select(
        "doc_id", "text_sha256", "n_words")
    suspects = staged(texts_of(docs).join(
        marks.join(copied.select("doc_id").distinct(), "doc_id", "left_anti"), "doc_id"), "suspects")

    windows = staged(_windows(suspects, window), "windows")
    elsewhere = windows.select("doc_id", F.explode("first").alias("hash")).withColumn(
        "owner", F.min("doc_id").over(alike)).where("doc_id > owner").select("doc_id", "hash")
    gone = elsewhere.union(windows.select("doc_id", F.explode("later").alias("hash"))).groupBy("doc_id").agg(
        F.collect_set("hash").alias("gone"))
    trimmed = _trimmed(suspects.drop("marks").join(gone, "doc_id"), window)
    emptied = copied.select(
        "doc_id", "text_sha256", F.col("n_words").alias("n_removed"),
        F.lit(_sha256([])).alias("kept_sha256"), F.lit("").alias("kept_text"))
    left = trimmed.union(emptied).dropDuplicates(["doc_id", "text_sha256"])
    return read.select("doc_id", "n_words", "text_sha256").join(left, ["doc_id", "text_sha256"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"), "kept_text")
