"""Runnable streaming jobs: source folders in, sink tables out.

Each job runs its query until the data available now is processed, then stops, which is
how a scheduled incremental job runs; rerun on the same checkpoint folder it picks up only
new files. Jobs return the sink read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelake import schemas
from drivelake.operators import ingest, search
from drivelake.operators.joins import join_small
from drivelake.sources.warehouse import Warehouse
from drivelake.streaming import logs as sl


def _batch_dir(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, sink: str, schema) -> DataFrame:
    """The rows of all batches; none before the first batch has written."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_log_dedup(spark: SparkSession, source: str, schema, sink: str, checkpoint: str) -> DataFrame:
    """Deduplicate a log stream into an append-only sink table."""
    sl.run_append(sl.dedup_stream(sl.read_stream(spark, source, schema)), sink, checkpoint)
    return spark.read.schema(schema).parquet(sink)


def stream_signal_minute_stats(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    sl.run_append(sl.signal_minute_stats(sl.read_stream(spark, source, schemas.CAN_LOG)), sink, checkpoint)
    return spark.read.parquet(sink)


def stream_gps_minute_features(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    sl.run_append(sl.gps_minute_features(sl.read_stream(spark, source, schemas.GPS_LOG)), sink, checkpoint)
    return spark.read.parquet(sink)


def stream_window_segments(spark: SparkSession, gps_source: str, can_source: str, sink: str,
                           checkpoint: str) -> DataFrame:
    gps = sl.read_stream(spark, gps_source, schemas.GPS_LOG)
    can = sl.read_stream(spark, can_source, schemas.CAN_LOG)
    sl.run_append(sl.window_segments(gps, can), sink, checkpoint)
    return spark.read.parquet(sink)


def silent_vehicle_alerts(spark: SparkSession, can_source: str, gps_source: str, sink: str, checkpoint: str,
                          silence: str = sl.SILENCE) -> DataFrame:
    """Append an alert for every vehicle that stopped sending for more than ``silence``."""
    can = sl.read_stream(spark, can_source, schemas.CAN_LOG)
    gps = sl.read_stream(spark, gps_source, schemas.GPS_LOG)
    sl.run_append(sl.silent_vehicles(can, gps, silence), sink, checkpoint)
    return spark.read.schema("vehicle_id string, silent_since timestamp_ntz").parquet(sink)


def stream_vehicle_counts(spark: SparkSession, can_source: str, gps_source: str, result: str,
                          checkpoint: str) -> DataFrame:
    """Keep a result table of per-vehicle running totals current (complete output)."""
    can = sl.read_stream(spark, can_source, schemas.CAN_LOG)
    gps = sl.read_stream(spark, gps_source, schemas.GPS_LOG)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The whole current table, written per batch; a replayed batch writes it again.
        batch.write.mode("overwrite").parquet(_batch_dir(result, batch_id))

    sl.run_batches(sl.vehicle_counts(can, gps), publish, checkpoint, output_mode="complete")
    return latest_result(spark, result)


def latest_result(spark: SparkSession, result: str) -> DataFrame:
    """The newest complete result table written by :func:`stream_vehicle_counts`."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(result)
    fs = path.getFileSystem(conf)
    ids = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(path)
           if s.getPath().getName().startswith("batch_id=")]
    return spark.read.parquet(_batch_dir(result, max(ids)))


def stream_search_requests(spark: SparkSession, source: str, index: DataFrame, sink: str,
                           checkpoint: str) -> DataFrame:
    """Answer each arriving search request against a fixed index; append its results."""
    requests = sl.read_stream(spark, source, schemas.SEARCH_LOG)

    def answer(batch: DataFrame, batch_id: int) -> None:
        out = search.batch_vector_search(batch, index)
        out.write.mode("overwrite").parquet(_batch_dir(sink, batch_id))

    sl.run_batches(requests, answer, checkpoint)
    return _read_batches(spark, sink, _SEARCH_RESULT).drop("batch_id")


_SEARCH_RESULT = "request_id bigint, rank int, vehicle_id string, chunk_id int, chunk_file string, " \
                 "similarity double, batch_id int"


def stream_ingest_recordings(spark: SparkSession, recordings_source: str, can_lines: DataFrame,
                             gps_lines: DataFrame, can_sink: str, gps_sink: str, quarantine: str,
                             checkpoint: str) -> DataFrame:
    """Load recordings as they are uploaded, appending their rows to both log tables.

    Each micro-batch holds newly uploaded recordings; only their lines are parsed.
    Rejected recordings add no rows and are listed in ``quarantine`` with their first
    bad line. Batch outputs are written under their batch id, so a replayed batch
    replaces its own output instead of adding to it.
    """
    recordings = sl.read_stream(spark, recordings_source, schemas.RECORDINGS)

    def load(batch: DataFrame, batch_id: int) -> None:
        recs = batch.cache()
        ids = recs.select("recording_id")
        # The range of ids reaches the Parquet scan, which then skips the lines of other uploads.
        first, last = ids.agg(F.min("recording_id"), F.max("recording_id")).first()
        statuses = []
        for kind, lines, sink in (("can", can_lines, can_sink), ("gps", gps_lines, gps_sink)):
            batch_lines = join_small(lines.where(F.col("recording_id").between(first, last)), ids, "recording_id", "left_semi")
            staged = Warehouse(spark, _batch_dir(sink, batch_id))
            # The batch's own folder: a replayed batch rewrites it instead of adding rows.
            _, status = ingest.store_log(recs, batch_lines, kind, staged, "rows")
            statuses.append(status)
        (statuses[0].unionByName(statuses[1]).where(F.col("status") == "rejected")
         .write.mode("overwrite").parquet(_batch_dir(quarantine, batch_id)))
        recs.unpersist()

    sl.run_batches(recordings, load, checkpoint)
    return _read_batches(spark, f"{can_sink.rstrip('/')}/batch_id=*/rows.parquet",
                         "ts timestamp_ntz, vehicle_id string, signal string, value double")
