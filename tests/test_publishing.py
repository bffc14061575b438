"""Replacing and merging published data: failed jobs, odd text, changed settings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from userprism.operators.filters import filter_occurred_since
from userprism.plans import features, quality
from userprism.sinks import replacement, tables
from userprism.sinks.tables import merge_by_key, overwrite_csv, overwrite_partition, overwrite_table
from userprism.sources.exports import EXPORT_SCHEMAS


def failing(spark):
    return spark.range(20).select(F.when(F.col("id") > 5, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("id"))


@pytest.mark.parametrize("kind", ["path", "table"])
def test_failed_replacement_keeps_the_old_rows(spark, scratch, kind):
    target = os.path.join(scratch, "t") if kind == "path" else "kept_after_failure"
    overwrite_table(spark, spark.range(7), target)
    overwrite_table(spark, spark.range(3), target)
    with pytest.raises(Exception, match="stop"):
        overwrite_table(spark, failing(spark), target)
    assert (spark.read.parquet(target) if kind == "path" else spark.table(target)).count() == 3
    if kind == "table":
        spark.sql(f"DROP TABLE {target}")


def test_a_failed_first_write_is_repeated_whole(spark, scratch):
    target = os.path.join(scratch, "new")
    with pytest.raises(Exception, match="stop"):
        overwrite_table(spark, failing(spark), target)
    assert sorted(r.id for r in overwrite_table(spark, spark.range(3), target).collect()) == [0, 1, 2]


def test_failed_partition_replacement_keeps_the_old_day(spark, scratch):
    target = os.path.join(scratch, "days")
    overwrite_partition(spark, spark.range(4), target, "20200101")
    with pytest.raises(Exception, match="stop"):
        overwrite_partition(spark, failing(spark), target, "20200101")
    assert spark.read.parquet(target).count() == 4


def test_csv_keeps_odd_text(spark, scratch):
    # Made-up values for the test.
    values = [" a ", "\tb", "c\nd", 'say "x"', "back\\slash", "\\", 'ends"', "a,b", "e\r\nf", "ü 漢"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")
    back = overwrite_csv(spark, df, os.path.join(scratch, "csv"))
    assert {int(r.id): r.v for r in back.collect()} == dict(enumerate(values))


def test_merge_keeps_its_layout_when_buckets_change(spark, scratch):
    target = os.path.join(scratch, "merged")
    os.makedirs(os.path.join(target, "_temporary"))  # what a stopped first write leaves
    rows = spark.range(20).select(F.lit("t").alias("app_id"), F.col("id").cast("string").alias("user_id"), F.lit(1).alias("v"))
    assert merge_by_key(spark, target, rows, buckets=8).count() == 20
    new = rows.where("user_id < '2'").withColumn("v", F.lit(2)).unionByName(spark.createDataFrame([("t", None, 3)], "app_id string, user_id string, v int"))
    merged = merge_by_key(spark, target, new, buckets=5)
    assert merged.count() == 21
    assert merged.where("v = 2").count() == new.count() - 1
    assert merge_by_key(spark, target, new, buckets=3).count() == 21


def test_merge_of_nothing_gives_an_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "app_id string, user_id string, v int")
    assert merge_by_key(spark, os.path.join(scratch, "m"), empty).count() == 0


def views(spark, times):
    rows = [("t", "u", "p", at, 1, "/", "20200101") for at in times]
    return spark.createDataFrame(rows, EXPORT_SCHEMAS["product_views"])


def test_quarantine_without_invalid_views_is_empty(spark, scratch):
    views(spark, ["2019-01-02 03:04:05"]).write.parquet(os.path.join(scratch, "product_views.parquet"))
    assert quality.quarantine_invalid_views(spark, scratch).count() == 0


def test_filter_accepts_times_after_a_form_feed(spark):
    assert filter_occurred_since(views(spark, ["\f2019-05-02 03:04:05", "2018-01-01 00:00:00"]), "visited_at", "2019-01-01").count() == 1


def test_purchase_records_truncate_any_price(spark):
    base = {f.name: None for f in EXPORT_SCHEMAS["shop_orders"]}
    prices = {"a": "99999999999999999999.99", "b": "-5.75", "c": "12.7", "d": "N/A"}
    rows = [
        tuple((base | {"order_id": o, "app_id": "t", "user_id": o, "product_id": "p", "price": p, "order_state": 1,
                       "settle_status": 2, "created_at": "2019-01-01 00:00:00"}).values())
        for o, p in prices.items()
    ]
    profile = features.compute_feature(spark.createDataFrame(rows, EXPORT_SCHEMAS["shop_orders"]), features.ORDER_PROFILE)
    got = {r.id[2:]: r.bought_products[0] for r in profile.collect()}
    for order, price in {"a": "99999999999999999999", "b": "-5", "c": "12", "d": "0"}.items():
        assert f'"{price}"' in got[order]


@pytest.mark.parametrize("kind", ["path", "table", "partition", "csv", "merge"])
def test_a_stopped_replacement_is_finished_later(spark, scratch, monkeypatch, kind):
    """The job stops after the old data is gone and before all of the new data is in place."""
    target = "stopped_replacement" if kind == "table" else os.path.join(scratch, kind)
    rows = spark.range(40).select(F.lit("t").alias("app_id"), F.col("id").cast("string").alias("user_id"), F.lit(1).alias("v"))
    new = rows.where("v < 3").withColumn("v", F.lit(2))
    write = {
        "path": lambda df: tables.overwrite_table(spark, df, target),
        "table": lambda df: tables.overwrite_table(spark, df, target),
        "partition": lambda df: tables.overwrite_partition(spark, df, target, "20200101"),
        "csv": lambda df: tables.overwrite_csv(spark, df, target),
        "merge": lambda df: tables.merge_by_key(spark, target, df, buckets=4),
    }[kind]
    write(rows)

    def lose_rows(df, place, **options):
        original[df_writer](df.limit(3), place, **options)
        raise RuntimeError("stopped")

    df_writer = {"path": "write_folder", "table": "write_table", "partition": "write_partition_folder", "csv": "write_csv", "merge": "write_buckets"}[kind]
    original = dict(replacement._writers)
    lose_rows.__name__ = df_writer
    with monkeypatch.context() as patched:
        patched.setattr(tables, df_writer, lose_rows)
        with pytest.raises(RuntimeError, match="stopped"):
            write(new)
    replacement.finish_replacements(spark, target)
    read = spark.table if kind == "table" else spark.read.option("header", True).csv if kind == "csv" else spark.read.parquet
    spark.catalog.clearCache()
    assert sorted((r.user_id, int(r.v)) for r in read(target).collect()) == sorted((str(i), 2) for i in range(40))
    assert write(rows).where("v = 1").count() == 40
    if kind == "table":
        spark.sql(f"DROP TABLE {target}")


def test_first_merge_writes_the_target_alone(spark, scratch, monkeypatch):
    def no_copy(*_):
        raise AssertionError("a new target needs no copy of its rows")

    monkeypatch.setattr(tables, "scratch_path", no_copy)
    monkeypatch.setattr(replacement, "scratch_path", no_copy)
    rows = spark.createDataFrame([("t", "u", 1), ("t", None, 2)], "app_id string, user_id string, n int")
    assert sorted(r.n for r in tables.merge_by_key(spark, f"{scratch}/new", rows).collect()) == [1, 2]
