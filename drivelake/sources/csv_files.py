"""Uploaded CSV files on a file system, read into the line-table layout.

``read_csv_lines`` turns files into one row per text line with its exact 0-based line
number, the layout the ingestion jobs parse. Files are read by Spark's text source, so a
large file is split across many tasks. Line numbers come from a two-level count: each
input split (file, byte offset of its block) counts its rows, a running sum over those
per-split counts gives every split's first line number, and rows inside a split are
numbered by their consecutive row ids. No task ever sorts a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivelake.operators.joins import join_small


def has_files(spark: SparkSession, folder: str, names: str) -> bool:
    """True if ``folder`` holds a file whose name matches the pattern ``names``."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", names).load(folder)
    return not found.select("path").isEmpty()


def read_csv_lines(spark: SparkSession, paths: str | list[str], names: str = "*") -> DataFrame:
    """``file_path``, ``line_no`` (0 = header) and ``line`` for every line of the files.

    ``names`` is a pattern for the file names; without a match there are no lines.
    """
    raw = spark.read.option("pathGlobFilter", names).text(paths, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"))
    splits = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = join_small(raw, offsets, ["file_path", "_block"])
    return numbered.select("file_path", (F.col("_offset") + F.col("_id") - F.col("_first")).cast("int").alias("line_no"),
                           "line")


def read_recording_lines(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Lines of the files ``<kind>_<recording_id>.csv`` in the layout of the line tables."""
    recording = F.regexp_extract("file_path", rf"/{kind}_(\d+)\.csv$", 1).try_cast("long")
    lines = read_csv_lines(spark, folder, f"{kind}_*.csv")
    return (lines.select(recording.alias("recording_id"), "line_no", "line")
            .where(F.col("recording_id").isNotNull()))
