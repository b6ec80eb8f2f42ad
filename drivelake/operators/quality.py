"""Data-quality and activity reports over the CAN and GPS logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.functions.numbers import nan_to_null
from drivelake.functions.timecols import epoch_micros
from drivelake.operators import sequences
from drivelake.operators import signals as sig
from drivelake.operators import windows as win

HOUR_MICROS = 3_600_000_000


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per distinct log row over all columns.

    Spark's grouping treats NULL as equal to NULL and NaN as equal to NaN, which is the
    comparison wanted here. Most rows of a log are distinct, so they are spread first and compared
    afterwards: a task then holds its share of them, not all rows of the piece of file it reads.
    """
    # Equal numbers may be stored as different bits (0.0 and -0.0), so the other columns spread the rows.
    spread = [f.name for f in log.schema if not isinstance(f.dataType, T.FractionalType)]
    return log.repartition(*spread).dropDuplicates()


def gps_fix_quality(gps: DataFrame) -> DataFrame:
    """Per vehicle: rows, missing fixes, bogus (0, 0) fixes, missing speeds, repeats."""
    known = gps.where(F.col("vehicle_id").isNotNull())
    # Count each distinct row once with its multiplicity, so repeats need no second pass.
    grouped = known.groupBy(*gps.columns).agg(F.count(F.lit(1)).alias("_m"))
    return grouped.groupBy("vehicle_id").agg(
        F.sum("_m").alias("n_rows"),
        F.sum(F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.col("_m")).otherwise(0)).alias("n_no_fix"),
        F.sum(F.when((F.col("lat") == 0.0) & (F.col("lon") == 0.0), F.col("_m")).otherwise(0)).alias("n_zero_fix"),
        F.sum(F.when(F.col("speed").isNull() | F.isnan("speed"), F.col("_m")).otherwise(0)).alias("n_no_speed"),
        (F.sum("_m") - F.count(F.lit(1))).alias("n_repeated"))


def can_signal_quality(can: DataFrame) -> DataFrame:
    """Per exact signal spelling: canonical name, volume, NULL and NaN values, vehicles."""
    return can.groupBy("signal").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("n_null"),
        F.sum(F.when(F.isnan("value"), 1).otherwise(0)).cast("long").alias("n_nan"),
        F.countDistinct("vehicle_id").alias("n_vehicles"),
    ).select("signal", F.lower(F.regexp_replace("signal", r"^\s+|\s+$", "")).alias("canonical"), "n_rows",
             "n_null", "n_nan", "n_vehicles")


def late_arrivals(gps: DataFrame, lateness_hours: float = 1.0) -> DataFrame:
    """Per vehicle: rows, late rows and the greatest delay in seconds.

    ``gps`` must be read straight from its files: upload order is each row's position in
    its file (``_metadata.row_index``), and rows of different files are not compared. A
    row is late when its ``ts`` is more than ``lateness_hours`` before the greatest ``ts``
    of earlier rows of the same vehicle in the same file.
    """
    rows = gps.select("vehicle_id", "ts", F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.row_index").alias("_pos"))
    rows = rows.where(F.col("vehicle_id").isNotNull()).withColumn("_us", epoch_micros("ts"))
    rows = sequences.running_max_before(rows, ["_file", "vehicle_id"], "_pos", "_us",
                                        F.expr("_pos div 65536"), out="_prev_max")
    delay = (F.col("_prev_max") - F.col("_us")) / F.lit(1_000_000.0)
    late = F.col("_prev_max") - F.col("_us") > F.lit(int(lateness_hours * HOUR_MICROS))
    return rows.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("n_late"),
        F.max(F.when(late, delay)).alias("max_delay_s"))


def gps_coverage_gaps(gps: DataFrame, threshold_s: float = 10.0) -> DataFrame:
    """Periods longer than ``threshold_s`` between consecutive distinct fixes per vehicle."""
    fixes = gps.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", "ts").distinct()
    hour = F.date_trunc("hour", F.col("ts"))
    pairs = sequences.consecutive_pairs(fixes, ["vehicle_id"], "ts", hour)
    gap = (epoch_micros("next") - epoch_micros("prev")) / F.lit(1_000_000.0)
    return (pairs.select("vehicle_id", F.col("prev").alias("gap_start"), F.col("next").alias("gap_end"),
                         gap.alias("gap_s"))
            .where(F.col("gap_s") > F.lit(float(threshold_s))))


def daily_vehicle_activity(gps: DataFrame, can: DataFrame) -> DataFrame:
    """Per vehicle and calendar day: fixes, CAN rows, first/last time, mean GPS speed."""
    day = F.to_date("ts").alias("day")
    g = gps.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id", day).agg(
        F.count(F.lit(1)).alias("gps_fixes"), F.min("ts").alias("g_first"), F.max("ts").alias("g_last"),
        F.avg(nan_to_null("speed")).alias("gps_speed_mean"))
    c = can.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id", day).agg(
        F.count(F.lit(1)).alias("can_rows"), F.min("ts").alias("c_first"), F.max("ts").alias("c_last"))
    j = g.join(c, ["vehicle_id", "day"], "full")
    return j.select("vehicle_id", "day",
                    F.coalesce("gps_fixes", F.lit(0)).alias("gps_fixes"),
                    F.coalesce("can_rows", F.lit(0)).alias("can_rows"),
                    F.least("g_first", "c_first").alias("first_ts"),
                    F.greatest("g_last", "c_last").alias("last_ts"),
                    "gps_speed_mean")


def vehicle_signal_catalog(can: DataFrame) -> DataFrame:
    """Per vehicle: its distinct signal names sorted by code point, and its row count."""
    per = can.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id", "signal").agg(
        F.count(F.lit(1)).alias("n"))
    return per.groupBy("vehicle_id").agg(
        F.array_sort(F.collect_list("signal")).alias("signals"), F.sum("n").alias("n_rows"))


def segments_without_can(gps: DataFrame, can: DataFrame, length: int = win.WINDOW_SECONDS) -> DataFrame:
    """Kept windows with GPS rows but no CAN reading of their vehicle."""
    windows, _, bounds, keys = win.kept_windows(gps, length)
    with_can = sig.windowed_can(can, bounds, keys, length).select(*keys, "window_idx").distinct()
    return (windows.join(with_can, [*keys, "window_idx"], "left_anti")
            .select("vehicle_id", "chunk_id", "window_start", "n_rows"))


def top_speed_segments(gps: DataFrame, n: int = 3, length: int = win.WINDOW_SECONDS) -> DataFrame:
    """Each vehicle's ``n`` kept windows with the highest mean GPS speed."""
    windows, _, _, _ = win.kept_windows(gps, length)
    order = Window.partitionBy("vehicle_id").orderBy(F.desc_nulls_last("speed_mean"), "chunk_id")
    return (windows.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= n)
            .select("vehicle_id", "rank", "chunk_id", "window_start", "speed_mean"))


def speed_consistency(gps: DataFrame, can: DataFrame, length: int = win.WINDOW_SECONDS,
                      can_signal: str = "speed") -> DataFrame:
    """GPS against CAN speed per kept window where both exist; ``diff = can - gps``."""
    windows, _, bounds, keys = win.kept_windows(gps, length)
    placed = sig.windowed_can(can.where(F.col("signal") == F.lit(can_signal)), bounds, keys, length)
    can_mean = placed.groupBy(*keys, "window_idx").agg(F.avg(nan_to_null("value")).alias("can_speed_mean"))
    j = windows.join(can_mean, [*keys, "window_idx"])
    return (j.where(F.col("speed_mean").isNotNull() & F.col("can_speed_mean").isNotNull())
            .select("vehicle_id", "chunk_id", F.col("speed_mean").alias("gps_speed_mean"), "can_speed_mean",
                    (F.col("can_speed_mean") - F.col("speed_mean")).alias("diff")))
