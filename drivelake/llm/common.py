"""Shared by the corpus operators: tables, staged results, files, words and word hashes."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelake.session import scratch_path, ship_package

#: Odd multiplier of the rolling hashes over word sequences.
STEP = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a warehouse folder, with this package shipped to the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then read files that survive the loss of an executor, instead of computing
    the rows again.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` (NULL becomes empty) and the named columns; all others are left out."""
    return docs.select("doc_id", *more, F.coalesce(F.col("text"), F.lit("")).alias("text"))


def shared_files(path: str):
    """The file system and the path in it of a shared folder, for tasks that write plain files."""
    from pyarrow import fs

    if "://" not in path:
        path = "file://" + re.sub(r"^file:", "", path)
    return fs.FileSystem.from_uri(path)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def powers(n: int, step: int = STEP) -> np.ndarray:
    """``step`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, step, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums of products spread over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int, step: int = STEP) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words, from the words' hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(len(hashes), step), out=sums[1:])
    back = powers(n, pow(step, -1, 1 << 64))
    return mixed((sums[size:] - sums[:n]) * back)


def in_slices(batches, rows: int = 256):
    """Arrow batches of at most ``rows`` rows each, so that what a task makes of them stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
