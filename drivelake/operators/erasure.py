"""Erasing one vehicle's data from every stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelake.operators.ingest import BUCKET_COLUMN
from drivelake.sources.warehouse import Warehouse

#: Tables that name a vehicle, or a recording of one. The recordings come last: until then, a
#: run after a stop can still tell which raw lines are the vehicle's.
TABLES = ("can_csv_lines", "gps_csv_lines", "can_log", "gps_log", "segment_rows", "segment_index", "recordings")


def erase_vehicle(warehouse: Warehouse, vehicle_id: str) -> DataFrame:
    """Remove a vehicle's rows from all tables and report ``rows_removed`` and ``rows_left`` per table.

    Ids are compared exactly. Raw lines go with the recordings they belong to. All other rows stay
    as they are, repeats and rows without a vehicle included. A table that has no such rows isn't
    rewritten, and one that doesn't exist is reported with zeros.

    Every table changes at once or not at all, so a stop loses no rows, and the next run erases
    what is left. The rows that a run replaces remain as old versions: remove the folders in
    :meth:`~drivelake.sources.warehouse.Warehouse.old_versions` of each table to end the erasure.
    """
    spark, report = warehouse.spark, []
    recordings = warehouse.read("recordings") if warehouse.exists("recordings") else None
    for name in TABLES:
        if not warehouse.exists(name):
            report.append((name, 0, 0))
            continue
        bucketed = warehouse.partitioned_by(name, BUCKET_COLUMN)
        rows = spark.read.parquet(warehouse.path(name)) if bucketed else warehouse.read(name)
        if not name.endswith("_lines"):
            mine, kept = (rows.where(c) for c in (F.col("vehicle_id") == vehicle_id, ~F.col("vehicle_id").eqNullSafe(F.lit(vehicle_id))))
        elif recordings is None:
            mine, kept = rows.limit(0), rows
        else:
            gone = recordings.where(F.col("vehicle_id") == vehicle_id).select("recording_id")
            mine, kept = (rows.join(gone, "recording_id", how) for how in ("left_semi", "left_anti"))
        removed = mine.count()
        if removed and bucketed:
            warehouse.write_partitioned(name, kept, BUCKET_COLUMN)
        elif removed:
            warehouse.replace(name, kept.select(*rows.columns), keep_when_empty=False)
        report.append((name, removed, warehouse.count(name)))
    return spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_left bigint")
