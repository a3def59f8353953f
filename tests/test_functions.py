import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordersight.functions import (
    abbreviate_id,
    clip_fill,
    elapsed_days,
    format_timestamp,
    late_flag,
    normalize_category,
    round_half_even,
    round_half_up,
    safe_percent,
)
from ordersight.plans.model import split_quotas


def ts(*a):
    return dt.datetime(*a)


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_elapsed_days_floor_towards_minus_infinity(spark):
    rows = [(ts(2021, 3, 1, 3, 0), ts(2021, 3, 8, 0, 0)),      # 6 d 21 h -> 6
            (ts(2021, 3, 1, 10, 0), ts(2021, 3, 1, 9, 0)),     # -1 h -> -1
            (ts(2021, 3, 1, 10, 0), ts(2021, 3, 1, 10, 0)),    # 0
            (ts(2021, 3, 1, 10, 0), ts(2021, 3, 1, 9, 59, 59, 500000)),  # -0.5 s -> -1
            (ts(2021, 3, 1), None)]
    got = one(spark, rows, "a timestamp_ntz, b timestamp_ntz", elapsed_days("a", "b"))
    assert got == [6, -1, 0, -1, None]


def test_days_and_format_ignore_session_zone(spark):
    rows = [(ts(2017, 10, 15, 0, 30), ts(2017, 10, 20, 0, 10))]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz").select(
            elapsed_days("a", "b"), format_timestamp("a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(got) == (4, "2017-10-15 00:30:00")


def test_late_flag_strictly_after_and_null_is_not_late(spark):
    est = ts(2021, 5, 1)
    rows = [(est, est), (ts(2021, 5, 1, 0, 0, 1), est), (None, est), (est, None)]
    got = one(spark, rows, "d timestamp_ntz, e timestamp_ntz", late_flag("d", "e"))
    assert got == [False, True, False, False]


def test_normalize_category(spark):
    rows = [("\tMóveis Decoração ",), (None,), ("",), ("cama mesa\tbanho",), ("ÁUDIO ü",),
            ("moveis_decoração",)]
    got = one(spark, rows, "c string", normalize_category("c"))
    assert got == ["moveis_decoração", "sin_categoria", "", "cama_mesa\tbanho", "audio_u",
                   "moveis_decoração"]
    again = spark.createDataFrame([(g,) for g in got], "c string").select(
        normalize_category("c")).collect()
    assert [r[0] for r in again] == got


def test_rounding_rules(spark):
    rows = [(1.015,), (0.125,), (2.5,), (None,)]
    df = spark.createDataFrame(rows, "x double")
    even = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert even[:2] == [1.01, 0.12]
    assert [r[0] for r in df.select(round_half_even("x", 0)).collect()][2] == 2.0
    dec = spark.createDataFrame([(0.125,)], "x double").select(
        round_half_up(F.col("x").cast("decimal(10,3)"), 2).cast("double")).first()[0]
    assert dec == 0.13


def test_clip_safe_percent_abbreviate(spark):
    df = spark.createDataFrame([(-2.0, 0, "0123456789abcdef"), (None, 4, "x"), (float("nan"), 8, "")],
                               "v double, d int, s string")
    assert [r[0] for r in df.select(clip_fill("v", 0)).collect()] == [0, 0, 0]
    assert [r[0] for r in df.select(safe_percent(F.lit(2), "d")).collect()] == [None, 50.0, 25.0]
    assert df.select(abbreviate_id("s")).first()[0] == "01234567..."


def test_split_quotas_largest_remainder():
    # published sizes: 19,294 test rows of which 17,729 on time and 1,565 late
    assert split_quotas({0: 88644, 1: 7826}) == {0: 17729, 1: 1565}
    assert split_quotas({0: 5, 1: 5}) == {0: 1, 1: 1}
    q = split_quotas({0: 3, 1: 1})
    assert sum(q.values()) == 1 and q[0] == 1
