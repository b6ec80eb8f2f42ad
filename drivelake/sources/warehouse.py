"""Parquet tables under one root folder, one ``<name>.parquet`` path per table.

A warehouse on shared storage is what every job reads and replaces. New rows are written beside
the old ones and take their place when they are complete, so a failed write loses nothing, and
new rows may derive from the old ones. A run that stops while folders are being renamed leaves
its complete new version behind; whoever uses the table next finishes the exchange first. One
writer at a time may change a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake import schemas

#: Stored tables and their fixed schemas (``None``: schema taken from the files).
TABLE_SCHEMAS: dict[str, T.StructType | None] = {
    "recordings": schemas.RECORDINGS,
    "can_csv_lines": schemas.CSV_LINES,
    "gps_csv_lines": schemas.CSV_LINES,
    "can_log": schemas.CAN_LOG,
    "gps_log": schemas.GPS_LOG,
    "segment_rows": None,
    "segment_index": schemas.SEGMENT_INDEX,
    "search_log": schemas.SEARCH_LOG,
}


class Warehouse:
    """A folder of Parquet tables, local or on a shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _fs_path(self, name: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(hadoop_conf), path

    def exists(self, name: str) -> bool:
        self._finish(name)
        fs, path = self._fs_path(name)
        return bool(fs.exists(path))

    def old_versions(self, name: str) -> list[str]:
        """Folders that hold earlier rows of a table, for a way back; nothing here removes them."""
        fs, path = self._fs_path(name)
        return sorted(found.getPath().toString() for found in fs.globStatus(path.suffix(".before-*")) or [])

    def _finish(self, name: str) -> None:
        """Complete the exchange of a table, or of some of its partitions, that a stop cut short.

        The old version is moved aside only when the new one is complete. So a missing table with
        an old version has a new one of the same mark. New partitions wait in a folder of their
        own, and each that is still there has not taken its place yet.
        """
        fs, path = self._fs_path(name)
        moved = False
        if not fs.exists(path):
            for old in fs.globStatus(path.suffix(".before-*")) or []:
                new = path.suffix(".new-" + old.getPath().getName().rsplit("-", 1)[1])
                if fs.exists(new):
                    moved = self._move(fs, new, path)
        for done in fs.globStatus(path.suffix(".parts-*/_SUCCESS")) or []:
            parts = done.getPath().getParent()
            old = path.suffix(".before-" + parts.getName().rsplit("-", 1)[1])
            for part in fs.listStatus(parts):
                if part.isDirectory():
                    place = path.suffix("/" + part.getPath().getName())
                    if fs.exists(place):
                        fs.mkdirs(old)
                        self._move(fs, place, old.suffix("/" + part.getPath().getName()))
                    moved = self._move(fs, part.getPath(), place)
        if moved:
            self.spark.catalog.refreshByPath(self.path(name))

    @staticmethod
    def _move(fs, source, target) -> bool:
        if not fs.rename(source, target):
            raise OSError(f"{source} cannot be moved to {target}; run the job again to finish the change")
        return True

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a table with its fixed schema, so no inference pass runs.

        Partition columns of a partitioned layout are left out of the result.
        """
        self._finish(name)
        schema = schema if schema is not None else TABLE_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is None:
            return reader.parquet(self.path(name))
        return reader.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def partitioned_by(self, name: str, column: str) -> bool:
        """True when table ``name`` is stored in ``column=<value>`` folders."""
        self._finish(name)
        fs, path = self._fs_path(name)
        if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
            return False
        return any(st.getPath().getName().startswith(f"{column}=") for st in fs.listStatus(path))

    def replace_partitions(self, name: str, df: DataFrame, column: str) -> None:
        """Replace only the ``column`` partitions that ``df`` has rows for.

        Other partitions keep their files. ``df`` may read the table. The new partitions take
        their places when all of them are complete; the old ones remain as an old version.
        """
        self._finish(name)
        _, path = self._fs_path(name)
        parts = path.suffix(f".parts-{uuid.uuid4().hex[:12]}")
        df.hint("rebalance", column).write.partitionBy(column).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(parts.toString())
        self._finish(name)

    def ensure(self, name: str, schema: T.StructType) -> bool:
        """Create ``name`` empty with ``schema`` unless it exists. True when created."""
        if self.exists(name):
            return False
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(self.path(name))
        return True

    def replace(self, name: str, df: DataFrame, keep_when_empty: bool = True) -> int | None:
        """Replace table ``name`` with ``df`` and return the stored row count.

        With ``keep_when_empty`` an empty ``df`` leaves the old rows in place and returns
        ``None``. ``df`` may read the table it replaces, and a write that fails leaves the old
        rows in place.
        """
        if keep_when_empty and df.isEmpty():
            return None
        obs = Observation(f"replace_{name}")
        self._swap(name, df.observe(obs, F.count(F.lit(1)).alias("n")).write)
        return int(obs.get["n"])

    def _swap(self, name: str, writer: DataFrameWriter) -> None:
        """Write a new version of a table beside the old one, then let it take its place.

        The old rows stay readable until the new ones are complete, also for a plan that
        reads them. They remain afterwards as ``<table>.parquet.before-<id>``, for a way
        back; remove such folders when no longer needed.
        """
        self._finish(name)
        fs, path = self._fs_path(name)
        mark = uuid.uuid4().hex[:12]
        new = path.suffix(f".new-{mark}")
        writer.parquet(new.toString())
        if fs.exists(path):
            self._move(fs, path, path.suffix(f".before-{mark}"))
        self._move(fs, new, path)
        self.spark.catalog.refreshByPath(self.path(name))

    def count(self, name: str) -> int:
        return self.read(name).count()

    def write_partitioned(self, name: str, df: DataFrame, column: str) -> None:
        """Replace table ``name`` entirely with ``df`` stored in ``column`` partitions."""
        self._swap(name, df.hint("rebalance", column).write.partitionBy(column))
