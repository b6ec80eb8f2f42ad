"""The whole chain, from uploaded recordings to the searchable index.

Stages: ingest both logs, cut segments into ``segment_rows``, build ``segment_index``.
Each stage replaces its table from its inputs, and a finished stage leaves a marker in
the run folder, named after the recordings it covers, so new uploads run all stages again.
Started again with the same run folder, the chain skips finished stages
and redoes the interrupted one from its inputs, so a stopped run ends with the same
tables as an uninterrupted one, without duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake import schemas
from drivelake.operators import ingest, segments
from drivelake.plans import index
from drivelake.sources.warehouse import Warehouse

STAGES = ("ingest", "segments", "index")
WRITTEN_TABLES = ("can_log", "gps_log", "segment_rows", "segment_index")


def _marker(warehouse: Warehouse, run_dir: str, stage: str):
    jvm = warehouse.spark.sparkContext._jvm
    conf = warehouse.spark.sparkContext._jsc.hadoopConfiguration()
    uploads = warehouse.read("recordings").agg(
        F.count("*"), F.sum(F.xxhash64("recording_id", "uploaded_at").cast("decimal(38,0)"))).first()
    path = jvm.org.apache.hadoop.fs.Path(f"{run_dir.rstrip('/')}/_done_{stage}_{uploads[0]}_{uploads[1]}")
    return path.getFileSystem(conf), path


def _done(warehouse: Warehouse, run_dir: str, stage: str) -> bool:
    fs, path = _marker(warehouse, run_dir, stage)
    return bool(fs.exists(path))


def _mark(warehouse: Warehouse, run_dir: str, stage: str) -> None:
    fs, path = _marker(warehouse, run_dir, stage)
    fs.create(path, True).close()


def refresh_all(warehouse: Warehouse, encoder, run_dir: str, stop_after: str | None = None) -> DataFrame:
    """Run (or resume) the chain; one row per written table with its row count.

    ``stop_after`` ends the run after the named stage, as a stop would.
    """
    for stage in STAGES:
        if not _done(warehouse, run_dir, stage):
            if stage == "ingest":
                ingest.ingest_recordings(warehouse)
            elif stage == "segments":
                for table, schema in (("gps_log", schemas.GPS_LOG), ("can_log", schemas.CAN_LOG)):
                    warehouse.ensure(table, schema)  # uploads may hold one kind of recording only
                gps, can = warehouse.read("gps_log"), warehouse.read("can_log")
                warehouse.replace("segment_rows", segments.clustered(segments.segment_rows_wide(gps, can)), keep_when_empty=False)
            else:
                warehouse.ensure("segment_index", schemas.SEGMENT_INDEX)
                index.build_segment_index(warehouse, encoder)
            _mark(warehouse, run_dir, stage)
        if stage == stop_after:
            break
    rows = [(t, warehouse.count(t) if warehouse.exists(t) else 0) for t in WRITTEN_TABLES]
    return warehouse.spark.createDataFrame(rows, "table_name string, row_count bigint")
