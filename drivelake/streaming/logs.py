"""Structured Streaming jobs over the CAN and GPS logs and the search request log.

Sources are folders of Parquet files that grow as uploads arrive; files are read in
arrival order. Event time is ``ts``; the watermark trails the newest ``ts`` seen by the
allowed lateness (24 hours by default). Windowed results are emitted once, in append
mode, when the watermark passes the window's end; a producer that finishes a stream
sends a heartbeat row (NULL ``vehicle_id``, a ``ts`` past the last window plus the
lateness) so the last windows become final. Every query keeps its progress in a
checkpoint folder: restarted on the same folder, it neither loses nor repeats output.

Zone-less ``ts`` is turned into an instant with the same epoch microseconds for the
watermark, and window starts are turned back the same way, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake import schemas
from drivelake.functions.numbers import nan_to_null
from drivelake.functions.timecols import event_time, ntz_from_instant

LATENESS = "24 hours"
MINUTE = "1 minute"
SILENCE = "24 hours"
EVENT = "_event_time"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A growing folder of Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def with_event_time(df: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Add the event-time instant and the watermark that trails it by ``lateness``."""
    return df.withColumn(EVENT, event_time("ts")).withWatermark(EVENT, lateness)


def known_vehicle() -> F.Column:
    """Keep rows with a vehicle, evaluated above the watermark.

    Catalyst pushes filters that do not name the event-time column below the watermark;
    a row dropped there would not move the watermark. Naming the event time keeps this
    filter above it, so rows without a vehicle (heartbeats among them) still advance
    event time while being left out of every result.
    """
    return F.when(F.col(EVENT).isNotNull(), F.col("vehicle_id").isNotNull())


def drain(query) -> None:
    """Let a started query process everything available, then stop it.

    Unlike an ``availableNow`` trigger this also runs the batches without new data that
    evict state once the watermark has moved, so windows closed by the last rows are
    emitted before the stop. Errors of the query are raised here.
    """
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_append(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Run ``df`` over all data available now into a Parquet sink, then stop.

    The file sink commits each batch exactly once through its log, so a restart on the
    same checkpoint continues where the last committed batch ended.
    """
    drain(df.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start(sink))


def run_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                output_mode: str = "append") -> None:
    """Run ``df`` over all data available now, handing each micro-batch to ``handle``."""
    drain(df.writeStream.outputMode(output_mode).foreachBatch(handle)
          .option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start())


def dedup_stream(log: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each distinct row once, emitted on first sight.

    Deduplication state is keyed by the whole row and kept until the watermark passes
    the row's time, so a copy arriving within the lateness is dropped.
    """
    cols = log.columns
    return with_event_time(log, lateness).dropDuplicates([*cols, EVENT]).select(*cols)


def signal_minute_stats(can: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per vehicle, exact signal name and epoch-aligned minute: rows, mean, max, min."""
    v = nan_to_null("value")
    agg = (with_event_time(can, lateness).where(known_vehicle())
           .groupBy(F.window(EVENT, MINUTE), "vehicle_id", "signal")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(v).alias("mean"), F.max(v).alias("max"),
                F.min(v).alias("min")))
    return agg.select("vehicle_id", "signal", ntz_from_instant(F.col("window.start")).alias("window_start"),
                      "n_rows", "mean", "max", "min")


def gps_minute_features(gps: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per vehicle and minute: fixes, mean speed and position ranges."""
    speed, lat, lon = nan_to_null("speed"), nan_to_null("lat"), nan_to_null("lon")
    agg = (with_event_time(gps, lateness).where(known_vehicle())
           .groupBy(F.window(EVENT, MINUTE), "vehicle_id")
           .agg(F.count(F.lit(1)).alias("n_fixes"), F.avg(speed).alias("speed_mean"),
                (F.max(lat) - F.min(lat)).alias("lat_range"), (F.max(lon) - F.min(lon)).alias("lon_range")))
    return agg.select("vehicle_id", ntz_from_instant(F.col("window.start")).alias("window_start"),
                      "n_fixes", "speed_mean", "lat_range", "lon_range")


def window_segments(gps: DataFrame, can: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per vehicle and minute with GPS rows: GPS speed features and CAN ``can_stats``.

    Both streams are unioned into one tagged stream. A first windowed aggregation
    summarises each (minute, vehicle, source, signal); a second, chained on the first
    window's time, folds those few rows per minute into one row. Minutes without GPS
    are dropped.
    """
    g = gps.select("ts", "vehicle_id", F.lit("gps").alias("src"), F.lit(None).cast("string").alias("signal"),
                   F.col("speed").alias("value"))
    c = can.select("ts", "vehicle_id", F.lit("can").alias("src"), "signal", "value")
    v = nan_to_null("value")
    per_signal = (with_event_time(g.unionByName(c), lateness).where(known_vehicle())
                  .groupBy(F.window(EVENT, MINUTE), "vehicle_id", "src", "signal")
                  .agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                       F.max(v).alias("max"), F.min(v).alias("min")))
    is_gps = F.col("src") == "gps"
    entry = F.struct(F.col("signal"), F.struct(*[F.col(s) for s in schemas.SIGNAL_STATS]))
    per_minute = (per_signal.groupBy(F.window(F.window_time("window"), MINUTE).alias("minute"), "vehicle_id")
                  .agg(F.max(F.when(is_gps, F.col("n"))).alias("n_fixes"),
                       F.max(F.when(is_gps, F.col("mean"))).alias("speed_mean"),
                       F.max(F.when(is_gps, F.col("std"))).alias("speed_std"),
                       F.collect_list(F.when(~is_gps, entry)).alias("_entries")))
    return (per_minute.where(F.col("n_fixes").isNotNull())
            .select("vehicle_id", ntz_from_instant(F.col("minute.start")).alias("window_start"),
                    F.col("n_fixes").cast("long").alias("n_fixes"), "speed_mean", "speed_std",
                    F.map_from_entries("_entries").cast(schemas.CAN_STATS).alias("can_stats")))


def vehicle_counts(can: DataFrame, gps: DataFrame) -> DataFrame:
    """Running totals per vehicle over both streams: CAN rows, GPS rows, newest ``ts``.

    A result over all time (no watermark): its state is one row per vehicle.
    """
    both = (can.select("vehicle_id", "ts", F.lit(1).alias("c"), F.lit(0).alias("g"))
            .unionByName(gps.select("vehicle_id", "ts", F.lit(0).alias("c"), F.lit(1).alias("g"))))
    return (both.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id")
            .agg(F.sum("c").cast("long").alias("can_rows"), F.sum("g").cast("long").alias("gps_rows"),
                 F.max("ts").alias("last_ts")))


def silent_vehicles(can: DataFrame, gps: DataFrame, silence: str = SILENCE, lateness: str = LATENESS) -> DataFrame:
    """One alert per silence: the last time before a vehicle sent nothing for more than ``silence``.

    Rows of both logs that lie no further apart than that form one session of their vehicle. The
    session ends, and its alert is sent, when the watermark has passed ``silence`` too; until then
    a late row can still fill the gap. Repeated rows and their order change nothing. State is one
    row per vehicle and open session.
    """
    both = can.select("ts", "vehicle_id").unionByName(gps.select("ts", "vehicle_id"))
    # A row exactly `silence` after the last one still joins its session, so wait until it would be late.
    session = F.session_window(EVENT, silence)
    return (with_event_time(both, f"{lateness} 1 millisecond").where(known_vehicle()).groupBy(session, "vehicle_id")
            .agg(F.max("ts").alias("silent_since")).select("vehicle_id", "silent_since"))
