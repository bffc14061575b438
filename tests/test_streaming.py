"""Streams over export files arriving out of order, with a restart in between."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from userprism.plans import features, orders
from userprism.sources.exports import read_export
from userprism.streaming import features as S
from tests.conftest import assert_matches_sql


def _land(spark, root, table, landing, parts):
    """Split an export by load day into ``parts`` files, newest first."""
    df = read_export(spark, root, table)
    days = sorted(r.statdate for r in df.select("statdate").distinct().collect())
    cuts = [days[i * len(days) // parts] for i in range(parts)] + ["99999999"]
    paths = []
    for i in reversed(range(parts)):
        path = os.path.join(landing, f"part{i}")
        df.where((F.col("statdate") >= cuts[i]) & (F.col("statdate") < cuts[i + 1])).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, landing, upto):
    """Move the first ``upto`` staged files into the folder the stream reads."""
    folder = os.path.join(landing, "in")
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(folder, f"{i}-{f}")):
                os.link(os.path.join(p, f), os.path.join(folder, f"{i}-{f}"))
    return folder


def test_visit_activity_stream_with_restart(spark, sf, scratch):
    paths = _land(spark, sf, "page_visits", scratch, 3)
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    folder = _stage(paths, scratch, 2)
    S.maintain_feature(spark, folder, features.VISIT_ACTIVITY, target, ckpt, max_files_per_trigger=1)
    folder = _stage(paths, scratch, 3)
    done = S.maintain_feature(spark, folder, features.VISIT_ACTIVITY, target, ckpt)
    assert_matches_sql(done, sf, features.VISIT_ACTIVITY_FULL_SQL)
    again = S.maintain_feature(spark, folder, features.VISIT_ACTIVITY, target, ckpt)
    assert_matches_sql(again, sf, features.VISIT_ACTIVITY_FULL_SQL)


def test_order_profile_and_paid_sink_streams(spark, sf, scratch):
    paths = _land(spark, sf, "shop_orders", scratch, 2)
    folder = _stage(paths, scratch, 1)
    t1, c1 = os.path.join(scratch, "profile"), os.path.join(scratch, "c1")
    t2, c2 = os.path.join(scratch, "paid"), os.path.join(scratch, "c2")
    S.maintain_feature(spark, folder, features.ORDER_PROFILE, t1, c1)
    S.append_paid_orders(spark, folder, t2, c2)
    folder = _stage(paths, scratch, 2)
    assert_matches_sql(S.maintain_feature(spark, folder, features.ORDER_PROFILE, t1, c1), sf,
                       features.ORDER_PROFILE_FULL_SQL)
    S.append_paid_orders(spark, folder, t2, c2)
    assert_matches_sql(S.append_paid_orders(spark, folder, t2, c2), sf, orders.FILTER_PAID_ORDERS_SQL)


def test_hourly_views_and_visited_products_streams(spark, data_root, scratch):
    root = os.path.join(data_root, "odd")
    got = S.stream_hourly_product_views(spark, root, os.path.join(scratch, "h"), os.path.join(scratch, "hc"))
    assert_matches_sql(got, root, S.HOURLY_PRODUCT_VIEWS_SQL)
    vp = S.stream_visited_products(spark, root, os.path.join(scratch, "v"), os.path.join(scratch, "vc"))
    assert_matches_sql(vp, root, features.VISITED_PRODUCTS_FULL_SQL)


def test_long_running_stream_picks_up_new_files(spark, sf, scratch):
    paths = _land(spark, sf, "page_visits", scratch, 2)
    folder = _stage(paths, scratch, 1)
    target, ckpt = os.path.join(scratch, "live"), os.path.join(scratch, "live-ckpt")
    query = S.start_feature_stream(spark, folder, features.VISIT_ACTIVITY, target, ckpt, "1 second")
    try:
        query.processAllAvailable()
        folder = _stage(paths, scratch, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    stored = spark.read.parquet(target).select("app_id", "user_id", "id", "latest_days_visited_at", "latest_visited_at")
    assert_matches_sql(stored, sf, features.VISIT_ACTIVITY_FULL_SQL)


def test_command_line_refresh(spark, sf, scratch, capsys):
    from userprism.__main__ import main

    assert main(["refresh-all", "--root", sf, "--target", os.path.join(scratch, "cli")]) == 0
    out = capsys.readouterr().out
    assert "membership:" in out and "user keys" in out


def test_streams_over_an_empty_export_give_an_empty_table(spark, sf, scratch):
    folder = os.path.join(scratch, "in")
    read_export(spark, sf, "product_views").limit(0).write.parquet(folder)
    target, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    assert S.maintain_feature(spark, folder, features.VISITED_PRODUCTS, target, ckpt).count() == 0
    assert S.hourly_product_views(spark, folder, f"{target}-hours", f"{ckpt}-hours").count() == 0


def test_hourly_views_resume_after_a_stop_during_a_merge(spark, sf, scratch, monkeypatch):
    paths = _land(spark, sf, "product_views", scratch, 2)
    target, ckpt = os.path.join(scratch, "hours"), os.path.join(scratch, "ckpt")
    S.hourly_product_views(spark, _stage(paths, scratch, 1), target, ckpt)
    folder = _stage(paths, scratch, 2)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(S, "merge_by_key", stop)
        with pytest.raises(Exception, match="stopped"):
            S.hourly_product_views(spark, folder, target, ckpt)
    assert_matches_sql(S.hourly_product_views(spark, folder, target, ckpt), sf, S.HOURLY_PRODUCT_VIEWS_SQL)
