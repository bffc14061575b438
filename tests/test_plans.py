"""Plan shapes that the jobs rely on at scale, and properties of their results."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from userprism.plans import activity, features, products
from userprism.sources.exports import read_export


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _hash_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", plan))


@pytest.mark.parametrize("feature", features.FEATURES, ids=[f.name for f in features.FEATURES])
def test_each_feature_is_one_hash_shuffle_without_python(spark, sf, feature):
    plan = _plan(features.compute_feature(read_export(spark, sf, feature.source), feature))
    assert _hash_shuffles(plan) == 1
    assert "EvalPython" not in plan
    assert re.search(r"(ObjectHashAggregate|HashAggregate|SortAggregate).*partial_", plan, re.S)


def test_wide_profile_is_one_shuffle_and_no_join(spark, sf):
    plan = _plan(features.wide_profile(features.read_feature_sources(spark, sf)))
    assert _hash_shuffles(plan) == 1
    assert "Join" not in plan


def test_last_activity_is_grouped_by_hashing(spark, sf):
    plan = _plan(activity.user_last_activity(spark, sf))
    assert _hash_shuffles(plan) == 1
    assert "HashAggregate" in plan and "Sort" not in plan


def test_top_k_limits_before_the_shuffle(spark, sf):
    plan = _plan(products.top_viewed_products_per_tenant(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_projection_reaches_the_scan(spark, sf):
    plan = _plan(features.compute_feature(read_export(spark, sf, "page_visits"), features.VISIT_ACTIVITY))
    assert "ReadSchema: struct<app_id:string,user_id:string,visited_at:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, sf):
    raw = read_export(spark, sf, "shop_orders")
    one = features.compute_feature(raw.coalesce(1), features.ORDER_PROFILE)
    many = features.compute_feature(raw.repartition(7, "order_id"), features.ORDER_PROFILE)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_history_lengths_sum_to_rows_and_paid_lists_align(spark, data_root):
    root = os.path.join(data_root, "odd")
    views = read_export(spark, root, "product_views")
    vp = features.compute_feature(views, features.VISITED_PRODUCTS)
    assert vp.agg(F.sum(F.size("visited_products"))).first()[0] == views.count()
    op = features.compute_feature(read_export(spark, root, "shop_orders"), features.ORDER_PROFILE)
    assert op.where(F.size("latest_days_paid_at") != F.size("bought_products")).count() == 0


def test_incremental_with_early_cutoff_equals_full_on_valid_rows(spark, sf):
    from userprism.functions.times import epoch_ms

    raw = read_export(spark, sf, "checkins").where(epoch_ms("created_at").isNotNull())
    full = features.compute_feature(raw, features.CHECKINS)
    early = features.compute_feature(
        features.filter_changed_since(raw, "1970-01-02 00:00:00"), features.CHECKINS
    )
    assert full.exceptAll(early).count() == 0 and early.exceptAll(full).count() == 0


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Shanghai"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf, zone):
    from userprism.plans import activity, orders
    from tests.conftest import assert_matches_sql

    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_matches_sql(products.product_view_sessions(spark, sf), sf, products.PRODUCT_VIEW_SESSIONS_SQL)
        assert_matches_sql(activity.tenant_daily_activity(spark, sf), sf, activity.TENANT_DAILY_ACTIVITY_SQL)
        assert_matches_sql(orders.conform_shop_orders(spark, sf), sf, orders.CONFORM_SHOP_ORDERS_SQL)
        assert_matches_sql(
            features.order_profile_full(spark, sf), sf, features.ORDER_PROFILE_FULL_SQL
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
