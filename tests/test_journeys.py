"""Attribution and session streams over files in any order, with a restart in between."""

from __future__ import annotations

import os
import re

import pytest

from tests.conftest import assert_matches_sql
from tests.test_streaming import _land, _stage
from userprism.plans.orders import ORDER_VIEW_ATTRIBUTION_SQL
from userprism.sinks.tables import merge_by_key
from userprism.streaming import journeys


def test_streams_with_a_restart(spark, sf, scratch, monkeypatch):
    folders = {}
    for table in ("shop_orders", "product_views"):
        os.makedirs(os.path.join(scratch, table))
        folders[table] = _land(spark, sf, table, os.path.join(scratch, table), 2)
    place = lambda table, parts: _stage(folders[table], os.path.join(scratch, table), parts)
    at = lambda name: os.path.join(scratch, name)
    views = place("product_views", 1)
    journeys.attribute_orders(spark, place("shop_orders", 1), views, at("credit"), at("credit-log"))
    journeys.finish_sessions(spark, views, at("idle"), at("idle-log"))
    place("product_views", 2)
    orders = place("shop_orders", 2)

    def stop(*args, **options):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(journeys, "merge_by_key", stop)
        with pytest.raises(Exception, match="stopped"):
            journeys.attribute_orders(spark, orders, views, at("credit"), at("credit-log"))
    assert_matches_sql(journeys.attribute_orders(spark, orders, views, at("credit"), at("credit-log")), sf, ORDER_VIEW_ATTRIBUTION_SQL)
    assert assert_matches_sql(journeys.finish_sessions(spark, views, at("idle"), at("idle-log")), sf, journeys.IDLE_SESSIONS_SQL) > 100


def test_credits_read_stored_views_once_and_stored_orders_not_again(spark, sf, monkeypatch):
    scans = []

    def merge(spark, target, updates, *args, **options):
        scans.extend(re.findall(r"(?<!InMemory)Relation \[([^\]]*)", updates._jdf.queryExecution().optimizedPlan().toString()))
        return merge_by_key(spark, target, updates, *args, **options)

    monkeypatch.setattr(journeys, "merge_by_key", merge)
    assert_matches_sql(journeys.stream_order_attribution(spark, sf), sf, ORDER_VIEW_ATTRIBUTION_SQL)
    assert len(scans) == 1 and "visited_at" in scans[0]


def test_streams_over_odd_rows(spark, data_root):
    root = os.path.join(data_root, "odd")
    assert_matches_sql(journeys.stream_order_attribution(spark, root), root, ORDER_VIEW_ATTRIBUTION_SQL)
    assert_matches_sql(journeys.stream_idle_sessions(spark, root), root, journeys.IDLE_SESSIONS_SQL)
