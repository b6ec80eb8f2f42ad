"""Physical plan shapes that matter at scale, and results that do not depend on layout."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from drivelake.operators import logs, quality, search, segments
from drivelake.sources.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, data_dir("sf0.01"))


def test_segments_use_equi_joins_and_no_python(wh):
    plan = _plan(segments.build_segments(wh.read("gps_log"), wh.read("can_log")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_distinct_rows_are_spread_before_they_are_compared(wh):
    """No table of all rows in a piece of file is built in front of the shuffle."""
    plan = _plan(quality.dedup_log(wh.read("can_log")))
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


def test_log_lookup_is_a_top_n(wh):
    df = logs.query_logs({"gps_log": wh.read("gps_log"), "can_log": wh.read("can_log")}, vehicle_id="KX-TEST-0001")
    plan = _plan(df)
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(vehicle_id,KX-TEST-0001)" in plan


def test_single_probe_search_is_a_top_n(wh):
    df = search.vector_top_k(wh.read("segment_index"), search.default_probe(wh.read("search_log")))
    assert "TakeOrderedAndProject" in _plan(df)


def test_query_parameters_are_values(wh):
    logs_ = {"gps_log": wh.read("gps_log"), "can_log": wh.read("can_log")}
    # Made-up hostile parameter text: it must be compared as a value, never run.
    assert logs.query_logs(logs_, vehicle_id="x' OR '1'='1", start=None, end=None).count() == 0
    assert logs.query_logs(logs_, vehicle_id="", start=None, end=None, limit=10).count() == 10
    for bad in (dict(table="users"), dict(limit=0), dict(limit=10001)):
        with pytest.raises(ValueError):
            logs.query_logs(logs_, **bad)


def test_results_do_not_depend_on_partitioning(spark, wh):
    gps, can = wh.read("gps_log"), wh.read("can_log")

    def rounded(v):
        if isinstance(v, float):
            return float(f"{v:.9g}")
        if isinstance(v, dict):
            return tuple(sorted((k, rounded(x)) for k, x in v.items()))
        if hasattr(v, "asDict"):
            return tuple(rounded(x) for x in v)
        return v

    def rows(df):
        # Sums of doubles depend on their order in the last bits; compare at 9 digits.
        return sorted(repr(tuple(rounded(v) for v in r)) for r in df.collect())

    base = rows(segments.build_segments(gps, can))
    shuffled = rows(segments.build_segments(gps.repartition(7), can.repartition(3)))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        single = rows(segments.build_segments(gps, can))
        gaps_one = rows(quality.gps_coverage_gaps(gps))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == shuffled == single
    assert gaps_one == rows(quality.gps_coverage_gaps(gps.repartition(5)))


def test_only_small_tables_are_broadcast(spark):
    from drivelake.operators.joins import join_small
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(50).select(F.col("id").alias("k"), F.lit("x").alias("v"))
    wide = spark.range(2000).select(F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 512).alias("v"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "6000")
    try:
        plans = [join_small(big, t, "k")._jdf.queryExecution().sparkPlan().toString() for t in (small, wide)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "BroadcastHashJoin" in plans[0] and "BroadcastHashJoin" not in plans[1]
