"""Folders of chunk files: one Parquet file per driving segment, whose columns differ.

A chunk's id stands only in its file's name, and a file has only the columns that its segment
had data for. Spark's own reader would fill in absent columns with NULL, so each file is opened
by itself here, and its rows carry the names of the columns that it has.
"""

from __future__ import annotations

import io

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from drivelake import schemas
from drivelake.operators.stored import DESCRIBED_SIGNALS
from drivelake.session import ship_package

FIELDS = {"vehicle_id": pa.string(), "ts": pa.timestamp("us"), **dict.fromkeys(("lat", "lon", "speed", "heading"), pa.float64()),
          **{f"can_{s}_{stat}": pa.float64() for s in DESCRIBED_SIGNALS for stat in schemas.SIGNAL_STATS}}
KINDS = {pa.string(): "string", pa.timestamp("us"): "timestamp_ntz", pa.float64(): "double"}


def read_chunk_files(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all files ``chunk_<id>.parquet`` in a folder and those below it.

    Returns ``path``, ``chunk_file`` (the file's name), ``columns`` (the names that the file has) and
    the columns in ``FIELDS``, NULL where the file lacks them; other columns are left out. Tasks
    open whole files, which hold about a minute of fixes each. Files without rows give none. A
    folder that doesn't exist raises an error; one without such files gives no rows.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "chunk_*.parquet").load(folder).select("path", "content")

    def rows(batches):
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                table = pq.read_table(io.BytesIO(content.as_py()))
                n, names = len(table), table.column_names
                columns = {"path": pa.repeat(path, n), "chunk_file": pa.repeat(pa.scalar(path.as_py().rsplit("/", 1)[1]), n),
                           "columns": pa.array([names] * n, pa.list_(pa.string()))}
                columns |= {c: table[c].cast(kind).combine_chunks() if c in names else pa.nulls(n, kind)
                            for c, kind in FIELDS.items()}
                yield from pa.table(columns).to_batches()

    kinds = ", ".join(f"{c} {KINDS[k]}" for c, k in FIELDS.items())
    return files.mapInArrow(rows, f"path string, chunk_file string, columns array<string>, {kinds}")
