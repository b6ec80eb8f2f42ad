"""Reading uploaded CSV files into numbered lines, and replacing stored tables."""

import pytest
from pyspark.sql import functions as F

from drivelake.sources.csv_files import read_csv_lines
from drivelake.sources.warehouse import Warehouse


def test_line_numbers_are_exact_across_splits(spark, tmp_path):
    files = {}
    for name, n in (("a.csv", 3000), ("b.csv", 5), ("c.csv", 1)):
        body = ["speed,brake"] + [f"{i}.5,0.{i % 10}" for i in range(n)]
        (tmp_path / name).write_text("\n".join(body) + "\n")
        files[name] = body
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_csv_lines(spark, str(tmp_path / "*.csv"))
        assert df.rdd.getNumPartitions() > 3
        got = {}
        for r in df.collect():
            got.setdefault(r["file_path"].rsplit("/", 1)[-1], {})[r["line_no"]] = r["line"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for name, body in files.items():
        assert [got[name][i] for i in range(len(body))] == body
        assert len(got[name]) == len(body)


def test_failed_replacement_keeps_the_old_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace("search_log", spark.range(5))
    broken = spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        wh.replace("search_log", broken, keep_when_empty=False)
    assert spark.read.parquet(wh.path("search_log")).count() == 5


def test_replacement_may_read_its_own_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.replace("search_log", spark.range(5))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        grown = spark.read.parquet(wh.path("search_log")).cache()
        assert wh.replace("search_log", grown.union(grown)) == 10
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert spark.read.parquet(wh.path("search_log")).count() == 10
