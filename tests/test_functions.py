"""Column functions and operators on small made-up rows, including odd values."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from userprism.functions.orders import is_paid, numeric_price, truncated_price
from userprism.functions.records import user_key
from userprism.functions.text import clean_sentinel
from userprism.functions.times import epoch_ms, epoch_ms_or_zero, format_utc_seconds, time_text_class
from userprism.operators import aggregates as A
from userprism.operators.filters import filter_changed_since, filter_recent_days, since_yesterday
from userprism.plans.features import compute_feature

TIMES = [
    ("2019-01-05 16:14:54.0", 1546704894000, "valid"),
    ("2019-01-05 16:14:54.987", 1546704894000, "valid"),
    ("  2019-01-05 16:14:54", 1546704894000, "valid"),
    ("2019-1-5 6:4:5", 1546668245000, "valid"),
    ("2019-01-05", None, "malformed"),
    ("2019-02-30 00:00:00", None, "malformed"),
    ("2019-01-05 24:00:00", None, "malformed"),
    ("NULL", None, "marker"),
    ("0000-00-00 00:00:00", None, "marker"),
    ("", None, "empty"),
    (None, None, "null"),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_time_text_is_read_in_utc_whatever_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _, _ in TIMES], "t string")
        got = df.select(epoch_ms("t"), epoch_ms_or_zero("t"), time_text_class("t"),
                        format_utc_seconds(epoch_ms("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for (text, ms, cls), (a, b, c, d) in zip(TIMES, got):
        assert (a, b, c) == (ms, ms or 0, cls), text
        if ms:
            assert d == dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def test_paid_rule_and_prices(spark):
    rows = [
        (1, 0, 0, 2, 5, "12.7", True), (1, 0, None, 1, None, " 59.00", True),
        (1, 0, 1, 2, 0, "NULL", False), (None, 2, 0, 0, 0, "N/A", False),
        (1, 2, 1, 1, 1, "1e2", True), (1, 0, 0, 1, 1, "-5.00", False),
    ]
    df = spark.createDataFrame(rows, "order_state int, settle_status int, use_collection int, goods_type int, ship_state int, price string, want boolean")
    got = df.select(is_paid().alias("p"), "want", numeric_price("price").cast("double").alias("n"),
                    truncated_price("price").alias("t")).collect()
    assert [r.p for r in got] == [r.want for r in got]
    assert [r.n for r in got] == [12.7, 59.0, None, None, 100.0, -5.0]
    assert [r.t for r in got] == [12, 59, 0, 0, 100, -5]


def test_latest_value_ties_and_nulls(spark):
    rows = [("k1", 1, "x"), ("k1", 3, "y"), ("k1", 2, "z"),
            ("k2", 5, "a"), ("k2", 5, "b"), ("k2", 5, None),
            ("k3", 1, "old"), ("k3", 9, None)]
    df = spark.createDataFrame(rows, "k string, t long, v string").repartition(3)
    got = {r.k: r.v for r in df.groupBy("k").agg(A.latest_value(F.col("t"), F.col("v")).alias("v")).collect()}
    assert got == {"k1": "y", "k2": "b", "k3": None}


def test_user_key_and_markers(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "b")], "app_id string, user_id string")
    assert [r.id for r in df.select(user_key().alias("id")).collect()] == ["a", "a", "a|b"]
    m = spark.createDataFrame([("NULL",), ("0000-00-00 00:00:00",), ("null",), ("0000-00-00 00:00:00.0",), (None,)], "s string")
    assert [r.c for r in m.select(clean_sentinel("s").alias("c")).collect()] == ["", "", "null", "0000-00-00 00:00:00.0", None]


def test_change_and_window_filters(spark):
    rows = [
        ("2024-02-28 10:00:00", "2024-03-01 00:00:01"),  # updated after the cutoff
        ("2024-03-01 00:00:00", None),                     # exactly at the cutoff
        ("2024-03-02 00:00:00", None),                     # created after
        (None, None),
    ]
    df = spark.createDataFrame(rows, "created_at string, updated_at string")
    kept = filter_changed_since(df, "2024-03-01 00:00:00").collect()
    assert [r.created_at for r in kept] == ["2024-02-28 10:00:00", "2024-03-02 00:00:00"]
    assert since_yesterday("2024-03-01") == dt.datetime(2024, 2, 29, tzinfo=dt.timezone.utc)
    ages = spark.createDataFrame([(f"{d} 12:00:00",) for d in ("2024-07-01", "2024-06-30", "2024-01-03", "2024-01-02")], "created_at string")
    kept = [r.created_at[:10] for r in filter_recent_days(ages, "created_at", "2024-06-30", 180).collect()]
    assert kept == ["2024-06-30", "2024-01-03"]


def test_year_prefilter_keeps_every_valid_later_time(spark):
    from userprism.operators.filters import filter_occurred_since

    rows = [("\t2019-12-05 00:00:00",), ("  2019-12-05 00:00:00.0",), ("2018-12-31 23:59:59",),
            ("NULL",), (None,), ("2020-1-2 3:4:5",), ("2019-12-01 00:00:00",)]
    df = spark.createDataFrame(rows, "t string")
    kept = [r.t for r in filter_occurred_since(df, "t", "2019-12-01 00:00:00").collect()]
    assert kept == ["\t2019-12-05 00:00:00", "  2019-12-05 00:00:00.0", "2020-1-2 3:4:5"]
