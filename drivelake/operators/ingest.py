"""Ingestion: uploaded CSV recordings to the long CAN log and the GPS log.

CAN files are wide (one row per 0.1 s, columns such as ``steering`` and ``speed``); GPS
files have one row per second under varying header spellings. Neither carries a usable
clock or vehicle, so each data row is stamped from its recording's ``origin_ts`` and its
row position, and takes the recording's ``vehicle_id``.

A recording whose used cells include one that is neither missing nor a decimal number is
rejected as a whole and loads nothing. Per-recording facts (header, chosen columns,
status) are tables of one row per file, broadcast under a size check, so the data lines
are never shuffled by recording and a huge file does not land in one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelake import schemas
from drivelake.functions.timecols import add_micros, epoch_micros
from drivelake.operators.joins import join_small
from drivelake.sources import csv_files
from drivelake.sources import csv_lines as csv
from drivelake.sources.warehouse import Warehouse

#: Row spacing of each recording kind, in microseconds.
PERIOD_MICROS = {"can": 100_000, "gps": 1_000_000}
#: Header spellings per GPS target; the first present spelling wins.
GPS_ALIASES = {
    "lat": ("lat", "latitude", "Latitude"),
    "lon": ("lon", "longitude", "Longitude"),
    "speed": ("speed", "Speed", "spd"),
    "heading": ("heading", "Heading", "course", "Course"),
}
GPS_TARGETS = tuple(GPS_ALIASES)


def _of_kind(recordings: DataFrame, kind: str) -> DataFrame:
    return recordings.where(F.col("kind") == F.lit(kind))


def _first_present(header: Column, names: tuple[str, ...]) -> Column:
    out = F.lit(None).cast("string")
    for name in reversed(names):
        out = F.when(F.array_contains(header, F.lit(name)), F.lit(name)).otherwise(out)
    return out


def resolve_gps_columns(recordings: DataFrame, lines: DataFrame) -> DataFrame:
    """Per GPS recording, the header spelling chosen for each target (NULL if none)."""
    heads = csv.header_fields(lines)
    recs = _of_kind(recordings, "gps").select("recording_id")
    out = recs.join(heads, "recording_id", "left")
    return out.select("recording_id", *[
        _first_present(F.col("header"), GPS_ALIASES[t]).alias(f"{t}_col") for t in GPS_TARGETS])


def _layouts(recordings: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """Per recording of ``kind``: metadata, used column names and their 1-based positions.

    ``used`` lists (target, column name, position) for the columns a load reads.
    """
    heads = csv.header_fields(lines)
    recs = _of_kind(recordings, kind).join(heads, "recording_id", "left")
    h = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    if kind == "can":
        entries = [F.struct(F.lit(s).alias("target"), F.lit(s).alias("name"),
                            F.array_position(h, F.lit(s)).cast("int").alias("pos"))
                   for s in schemas.CSV_SIGNALS]
    else:
        entries = []
        for t in GPS_TARGETS:
            name = _first_present(h, GPS_ALIASES[t])
            entries.append(F.struct(F.lit(t).alias("target"), name.alias("name"),
                                    F.coalesce(F.array_position(h, name), F.lit(0)).cast("int").alias("pos")))
    used = F.filter(F.array(*entries), lambda e: e["pos"] > 0)
    return recs.select("recording_id", "kind", "vehicle_id", "origin_ts", used.alias("used"))


def parse_rows(recordings: DataFrame, lines: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Parse data rows of every recording of ``kind``.

    Returns ``(rows, status)``. ``rows`` has ``recording_id``, ``line_no``, ``row_idx``,
    ``vehicle_id``, ``origin_ts``, ``cells`` (map target -> raw cell) and ``bad``;
    ``status`` has one row per recording with ``data_rows``, ``used_columns``,
    ``bad_line_no`` and ``status`` (empty, unmatched, rejected or ok).
    """
    layouts = _layouts(recordings, lines, kind)
    data = csv.numbered_data_lines(lines)
    rows = join_small(data, layouts, "recording_id")
    fields = csv.split_fields(F.col("text"))
    cells = F.map_from_entries(F.transform(F.col("used"), lambda e: F.struct(
        e["target"], F.get(fields, e["pos"] - 1))))
    rows = rows.select("recording_id", "line_no", "row_idx", "vehicle_id", "origin_ts", "used",
                       cells.alias("cells"))
    bad = F.exists(F.map_values("cells"), csv.is_bad_cell)
    rows = rows.withColumn("bad", bad)
    per_rec = rows.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("bad_line_no"))
    status = (layouts.join(per_rec, "recording_id", "left")
              .select("recording_id", "kind",
                      F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
                      F.transform("used", lambda e: e["name"]).alias("used_columns"),
                      F.col("bad_line_no").cast("int").alias("bad_line_no")))
    status = status.withColumn("status", F.when(F.col("data_rows") == 0, "empty")
                               .when(F.size("used_columns") == 0, "unmatched")
                               .when(F.col("bad_line_no").isNotNull(), "rejected")
                               .otherwise("ok"))
    return rows, status


def validate_recordings(recordings: DataFrame, can_lines: DataFrame, gps_lines: DataFrame) -> DataFrame:
    """One row per recording: data rows, used columns, first bad line and a status."""
    _, can_status = parse_rows(recordings, can_lines, "can")
    _, gps_status = parse_rows(recordings, gps_lines, "gps")
    return can_status.unionByName(gps_status)


def _accepted(rows: DataFrame, status: DataFrame) -> DataFrame:
    rejected = status.where(F.col("status") == "rejected").select("recording_id")
    return join_small(rows, rejected, "recording_id", "left_anti")


def _stamp(kind: str) -> Column:
    return add_micros("origin_ts", F.col("row_idx") * F.lit(PERIOD_MICROS[kind]))


def unpivot_can_signals(recordings: DataFrame, lines: DataFrame) -> DataFrame:
    """Long (signal, value) rows of accepted CAN recordings; missing cells give NULL."""
    rows, status = parse_rows(recordings, lines, "can")
    ok = _accepted(rows, status)
    long = ok.select("recording_id", "row_idx",
                     F.explode("used").alias("u"), "cells")
    return long.select("recording_id", "row_idx", F.col("u.name").alias("signal"),
                       csv.cell_value(F.col("cells")[F.col("u.target")]).alias("value"))


def _can_readings(rows: DataFrame, status: DataFrame) -> DataFrame:
    ok = _accepted(rows, status)
    long = ok.select("vehicle_id", _stamp("can").alias("ts"), F.explode("used").alias("u"), "cells")
    return long.select("ts", "vehicle_id", F.col("u.name").alias("signal"),
                       F.coalesce(csv.cell_value(F.col("cells")[F.col("u.target")]), F.lit(0.0)).alias("value"))


def _gps_fixes(rows: DataFrame, status: DataFrame) -> DataFrame:
    ok = _accepted(rows, status)
    values = [F.coalesce(csv.cell_value(F.col("cells")[F.lit(t)]), F.lit(0.0)).alias(t)
              for t in GPS_TARGETS]
    return ok.select(_stamp("gps").alias("ts"), "vehicle_id", *values)


_BUILDERS = {"can": _can_readings, "gps": _gps_fixes}


def load_can(recordings: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """CAN readings of accepted recordings and the per-recording status.

    Rows: ``ts = origin_ts + row_idx * 0.1 s``, the recording's ``vehicle_id``, the exact
    signal name and the value, 0.0 when the cell is missing.
    """
    rows, status = parse_rows(recordings, lines, "can")
    return _can_readings(rows, status), status


def load_gps(recordings: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """GPS fixes of accepted recordings and the per-recording status.

    Rows: ``ts = origin_ts + row_idx seconds``, the recording's ``vehicle_id`` and the
    chosen cells; a missing cell or a target without a header column gives 0.0.
    """
    rows, status = parse_rows(recordings, lines, "gps")
    return _gps_fixes(rows, status), status


def store_log(recordings: DataFrame, lines: DataFrame, kind: str, warehouse: Warehouse,
              table: str) -> tuple[int | None, DataFrame]:
    """Parse recordings of ``kind`` once and replace ``table`` with their rows.

    Finding rejected recordings and writing the accepted rows both need the parsed cells,
    so the parse is persisted (memory, spilling to disk) for the two passes instead of
    splitting every line twice. Returns the stored count (``None`` when nothing loaded)
    and the per-recording status.
    """
    rows, status = parse_rows(recordings, lines, kind)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        status = status.cache()  # one row per recording
        status.count()
        n = warehouse.replace(table, _BUILDERS[kind](rows, status))
    finally:
        rows.unpersist()
    return n, status


def zero_fill_cells(recordings: DataFrame, lines: DataFrame) -> DataFrame:
    """Numbers of the chosen GPS cells per data row, 0.0 where missing or unchosen."""
    rows, status = parse_rows(recordings, lines, "gps")
    ok = _accepted(rows, status)
    values = [F.coalesce(csv.cell_value(F.col("cells")[F.lit(t)]), F.lit(0.0)).alias(t)
              for t in GPS_TARGETS]
    return ok.select("recording_id", "row_idx", *values)


def stamp_rows(recordings: DataFrame, can_lines: DataFrame, gps_lines: DataFrame) -> DataFrame:
    """Vehicle and timestamp of each data row from its position and recording start."""
    out = None
    for kind, lines in (("can", can_lines), ("gps", gps_lines)):
        recs = _of_kind(recordings, kind).select("recording_id", "vehicle_id", "origin_ts")
        rows = join_small(csv.row_ordinals(lines), recs, "recording_id")
        part = rows.select("recording_id", "row_idx", "vehicle_id", _stamp(kind).alias("ts"))
        out = part if out is None else out.unionByName(part)
    return out


def csv_row_ordinals(can_lines: DataFrame, gps_lines: DataFrame) -> DataFrame:
    """Row position of every data line of every recording (both kinds)."""
    return csv.row_ordinals(can_lines).unionByName(csv.row_ordinals(gps_lines))


def recording_overlaps(recordings: DataFrame, can_lines: DataFrame, gps_lines: DataFrame,
                       bucket: timedelta = timedelta(hours=1)) -> DataFrame:
    """Pairs of recordings of one vehicle and kind whose stamped spans intersect.

    A span is ``[origin_ts, origin_ts + (n - 1) * period]`` for ``n`` data rows. Spans are
    bucketed by time and joined on (vehicle, kind, bucket), so only recordings that share
    a bucket are compared; each pair is reported from the bucket where its overlap starts.
    """
    counts = (csv.data_lines(can_lines).unionByName(csv.data_lines(gps_lines))
              .groupBy("recording_id").agg(F.count(F.lit(1)).alias("n")))
    period = F.when(F.col("kind") == "can", F.lit(PERIOD_MICROS["can"])).otherwise(F.lit(PERIOD_MICROS["gps"]))
    spans = (recordings.join(counts, "recording_id")
             .select("recording_id", "vehicle_id", "kind", F.col("origin_ts").alias("start"),
                     add_micros("origin_ts", (F.col("n") - 1) * period).alias("end")))
    us = int(bucket.total_seconds() * 1_000_000)
    spans = spans.withColumn("bucket", F.explode(F.sequence(_bucket(F.col("start"), us),
                                                            _bucket(F.col("end"), us))))
    a, b = spans.alias("a"), spans.alias("b")
    pairs = a.join(b, (F.col("a.vehicle_id") == F.col("b.vehicle_id")) & (F.col("a.kind") == F.col("b.kind"))
                   & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.recording_id") < F.col("b.recording_id"))
                   & (F.col("a.start") <= F.col("b.end")) & (F.col("b.start") <= F.col("a.end")))
    lo = F.greatest("a.start", "b.start")
    hi = F.least("a.end", "b.end")
    pairs = pairs.where(F.col("a.bucket") == _bucket(lo, us))
    return pairs.select(F.col("a.recording_id").alias("recording_id_a"),
                        F.col("b.recording_id").alias("recording_id_b"),
                        F.col("a.vehicle_id").alias("vehicle_id"), F.col("a.kind").alias("kind"),
                        ((epoch_micros(hi) - epoch_micros(lo)) / F.lit(1_000_000.0)).alias("overlap_s"))


def _bucket(ts: Column, micros: int) -> Column:
    m = epoch_micros(ts)
    return ((m - F.pmod(m, F.lit(micros))) / F.lit(micros)).cast("long")


def ingest_can_csv(recordings: DataFrame, lines: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, int | None, DataFrame]:
    """Replace ``can_log`` with the readings of all accepted CAN recordings.

    Returns the new ``can_log``, the stored row count (``None`` when nothing loaded and
    the old rows were kept) and the per-recording status, whose rejected rows list the
    quarantined recordings.
    """
    n, status = store_log(recordings, lines, "can", warehouse, "can_log")
    return warehouse.read("can_log"), n, status


def ingest_gps_csv(recordings: DataFrame, lines: DataFrame, warehouse: Warehouse) -> tuple[DataFrame, int | None, DataFrame]:
    """Replace ``gps_log`` with the fixes of all accepted GPS recordings."""
    n, status = store_log(recordings, lines, "gps", warehouse, "gps_log")
    return warehouse.read("gps_log"), n, status


def ingest_recordings(warehouse: Warehouse) -> DataFrame:
    """Load all CAN and GPS recordings of a warehouse into both log tables.

    Fails without changes when there is no CAN and no GPS recording. Returns one row per
    log: ``table_name``, ``row_count`` after the run, ``recordings_loaded`` and
    ``recordings_rejected``. A loaded recording is an accepted one with data rows; for CAN its
    header must name a signal too, since it has no readings otherwise. Each log is replaced from its
    inputs, so a rerun after a stop ends with the same tables.
    """
    spark = warehouse.spark
    recordings = warehouse.read("recordings")
    if recordings.where(F.col("kind").isin("can", "gps")).isEmpty():
        raise FileNotFoundError("no CAN or GPS recordings to load")
    report = []
    for kind, table in (("can", "can_log"), ("gps", "gps_log")):
        loads = F.col("status") == "ok" if kind == "can" else F.col("status") != "rejected"
        n, status = store_log(recordings, warehouse.read(f"{kind}_csv_lines"), kind, warehouse, table)
        if n is None:
            n = warehouse.count(table) if warehouse.exists(table) else 0
        summary = status.agg(
            F.sum(F.when(loads & (F.col("data_rows") > 0), 1).otherwise(0)).alias("loaded"),
            F.sum(F.when(F.col("status") == "rejected", 1).otherwise(0)).alias("rejected")).first()
        report.append((table, int(n), int(summary["loaded"] or 0), int(summary["rejected"] or 0)))
        status.unpersist()
    return spark.createDataFrame(report, "table_name string, row_count bigint, "
                                         "recordings_loaded bigint, recordings_rejected bigint")


def ingest_csv_folder(recordings: DataFrame, folder: str, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Load a folder of uploaded files ``can_<recording_id>.csv`` and ``gps_<recording_id>.csv``.

    ``recordings`` gives each file's vehicle and start; a recording without a file loads
    nothing. Both logs are replaced under the rules of :func:`ingest_can_csv` and
    :func:`ingest_gps_csv`, and a log for which nothing loads keeps its rows. A folder
    without such files raises ``FileNotFoundError`` and changes nothing.

    Returns the loaded rows of both logs, told apart by ``table_name``, and the status per
    recording, whose rejected rows list the quarantined files.
    """
    spark = warehouse.spark
    spark.catalog.refreshByPath(folder)  # files may have come since an earlier load in this session
    if not csv_files.has_files(spark, folder, "{can,gps}_*.csv"):
        raise FileNotFoundError(f"no CAN or GPS file in {folder}")
    loaded, statuses = [], []
    for kind, schema in (("can", schemas.CAN_LOG), ("gps", schemas.GPS_LOG)):
        table = f"{kind}_log"
        n, status = store_log(recordings, csv_files.read_recording_lines(spark, folder, kind), kind, warehouse, table)
        rows = spark.createDataFrame([], schema) if n is None else warehouse.read(table)
        loaded.append(rows.withColumn("table_name", F.lit(table)))
        statuses.append(status)
    both = loaded[0].unionByName(loaded[1], allowMissingColumns=True)
    return (both.select("table_name", "ts", "vehicle_id", "signal", "value", "lat", "lon", "speed", "heading"),
            statuses[0].unionByName(statuses[1]))


#: Hash buckets of vehicle ids in the partitioned CAN log layout.
VEHICLE_BUCKETS = 256
BUCKET_COLUMN = "vehicle_bucket"


def vehicle_bucket(vehicle_id: Column, buckets: int = VEHICLE_BUCKETS) -> Column:
    """Hash bucket of a vehicle id (NULL ids share one bucket)."""
    return F.pmod(F.xxhash64(vehicle_id), F.lit(buckets)).cast("int")


def reload_can_by_vehicle(recordings: DataFrame, lines: DataFrame, warehouse: Warehouse,
                          buckets: int = VEHICLE_BUCKETS) -> DataFrame:
    """Merge newly loaded CAN readings into ``can_log`` by vehicle.

    Every vehicle with loaded rows has all its existing rows replaced by them; rows of
    other vehicles (NULL vehicle included) stay exactly as they were. Rerunning gives the
    same table.

    ``can_log`` is kept in ``vehicle_bucket`` partitions: a reload reads and rewrites only
    the buckets of the vehicles it loads (dynamic partition overwrite), so its cost follows
    the size of the load, not of the log. A log in any other layout is rewritten once into
    buckets.
    """
    spark = warehouse.spark
    loaded, _ = load_can(recordings, lines)
    loaded = loaded.withColumn(BUCKET_COLUMN, vehicle_bucket(F.col("vehicle_id"), buckets))
    vehicles = loaded.select("vehicle_id").distinct()
    if warehouse.partitioned_by("can_log", BUCKET_COLUMN):
        touched = loaded.select(BUCKET_COLUMN).distinct()  # at most `buckets` rows
        current = (spark.read.parquet(warehouse.path("can_log"))
                   .join(F.broadcast(touched), BUCKET_COLUMN, "left_semi"))
        kept = join_small(current.select(*schemas.CAN_LOG.fieldNames(), BUCKET_COLUMN), vehicles,
                          "vehicle_id", "left_anti")
        warehouse.replace_partitions("can_log", kept.unionByName(loaded), BUCKET_COLUMN)
    else:
        current = warehouse.read("can_log") if warehouse.exists("can_log") else \
            spark.createDataFrame([], schemas.CAN_LOG)
        kept = join_small(current, vehicles, "vehicle_id", "left_anti")
        kept = kept.withColumn(BUCKET_COLUMN, vehicle_bucket(F.col("vehicle_id"), buckets))
        warehouse.write_partitioned("can_log", kept.unionByName(loaded), BUCKET_COLUMN)
    return warehouse.read("can_log")


def init_log_tables(warehouse: Warehouse) -> DataFrame:
    """Declare ``can_log``, ``gps_log`` and ``segment_index`` when absent; report counts.

    Existing tables and their rows are left untouched, so a second call changes nothing.
    """
    out = []
    for name, schema in (("can_log", schemas.CAN_LOG), ("gps_log", schemas.GPS_LOG),
                         ("segment_index", schemas.SEGMENT_INDEX)):
        warehouse.ensure(name, schema)
        out.append((name, warehouse.count(name)))
    return warehouse.spark.createDataFrame(out, "table_name string, row_count bigint")
