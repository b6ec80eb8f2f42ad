"""Column helpers: time arithmetic, number text, cosine."""

import math
import random
from datetime import datetime

import pytest

from drivelake.functions import numbers, timecols, vectors


def test_fixed_decimals_round_exact_binary_value_half_even(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.005,), (None,), (float("nan"),), (-2.5,), (2074.005214,)],
                               "v double")
    got = [r[0] for r in df.select(numbers.format_fixed("v", 2)).collect()]
    assert got == ["0.12", "2.67", "1.00", "nan", "nan", "-2.50", "2074.01"]


def test_fixed_decimals_agree_with_python_on_random_ties(spark):
    random.seed(3)
    vals = [random.randint(-10 ** 6, 10 ** 6) / 1000 + 0.0005 * random.randint(0, 1) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    for places in (1, 2, 6):
        got = [r[0] for r in df.select(numbers.format_fixed("v", places)).collect()]
        assert got == [f"{v:.{places}f}" for v in vals]


def test_epoch_seconds_floor_before_and_after_1970(spark):
    df = spark.createDataFrame([(datetime(1969, 12, 31, 23, 59, 59, 500000),), (datetime(2024, 1, 1, 0, 0, 1, 999999),)],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.select(timecols.epoch_seconds("ts")).collect()]
    assert got == [-1, 1704067201]


def test_timestamps_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(datetime(2024, 3, 10, 2, 30),)], "ts timestamp_ntz")
    before = df.select(timecols.epoch_micros("ts")).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = df.select(timecols.epoch_micros("ts")).first()[0]
        back = df.select(timecols.ntz_from_instant(timecols.event_time("ts"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after and back == datetime(2024, 3, 10, 2, 30)


def test_cosine_ranks_and_nulls(spark):
    df = spark.createDataFrame([([1.0, 0.0],), ([1.0, 1.0],), ([0.0, 1.0],), ([-1.0, 0.0],), ([0.0, 0.0],), (None,)],
                               "v array<float>")
    got = [r[0] for r in df.select(vectors.cosine("v", vectors_lit([1.0, 0.0]))).collect()]
    assert got[0] == 1.0 and math.isclose(got[1], 0.7071067811865475) and got[2] == 0.0
    assert got[3] == -1.0 and got[4] is None and got[5] is None


def test_cosine_width_mismatch_raises(spark):
    df = spark.createDataFrame([([1.0, 0.0, 0.0],)], "v array<float>")
    with pytest.raises(Exception):
        df.select(vectors.cosine("v", vectors_lit([1.0, 0.0]))).collect()


def vectors_lit(values):
    from pyspark.sql import functions as F
    return F.array(*[F.lit(v).cast("float") for v in values])
