"""Feature jobs against expected-result SQL, at the smallest scale and on the odd rows."""

from __future__ import annotations

import json
import os

import pytest

from userprism.plans import features as J
from userprism.plans.features import ORDER_PROFILE, compute_feature
from userprism.sources.exports import EXPORT_SCHEMAS, read_export
from tests.conftest import assert_matches_sql

CASES = [
    (J.membership_full, J.MEMBERSHIP_FULL_SQL),
    (J.order_profile_full, J.ORDER_PROFILE_FULL_SQL),
    (J.visit_activity_full, J.VISIT_ACTIVITY_FULL_SQL),
    (J.visited_products_full, J.VISITED_PRODUCTS_FULL_SQL),
    (J.favorites_full, J.FAVORITES_FULL_SQL),
    (J.checkins_full, J.CHECKINS_FULL_SQL),
    (J.exams_full, J.EXAMS_FULL_SQL),
    (J.exercises_full, J.EXERCISES_FULL_SQL),
    (J.communities_full, J.COMMUNITIES_FULL_SQL),
    (J.user_attributes_full, J.USER_ATTRIBUTES_FULL_SQL),
    (J.membership_incremental, J.MEMBERSHIP_INCREMENTAL_SQL),
    (J.order_profile_recent, J.ORDER_PROFILE_RECENT_SQL),
    (J.visit_activity_incremental, J.VISIT_ACTIVITY_INCREMENTAL_SQL),
    (J.visited_products_incremental, J.VISITED_PRODUCTS_INCREMENTAL_SQL),
    (J.favorites_incremental, J.FAVORITES_INCREMENTAL_SQL),
    (J.checkins_incremental, J.CHECKINS_INCREMENTAL_SQL),
    (J.exams_incremental, J.EXAMS_INCREMENTAL_SQL),
    (J.exercises_incremental, J.EXERCISES_INCREMENTAL_SQL),
    (J.communities_incremental, J.COMMUNITIES_INCREMENTAL_SQL),
    (J.user_attributes_incremental, J.USER_ATTRIBUTES_INCREMENTAL_SQL),
    (J.wide_user_profile, J.WIDE_USER_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_matches_expected_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    n = assert_matches_sql(job(spark, root), root, sql)
    assert n > 0


def test_order_profile_of_hand_written_orders(spark):
    # Made-up orders: one paid twice over, one unpaid with a huge price, one without a time.
    codes = dict(settle_status=2, use_collection=0, goods_type=0, ship_state=0, updated_at=None, statdate="20190103")
    orders = spark.createDataFrame([
        dict(order_id="o2", app_id="t", user_id="u", product_id="a", price="-1.9", order_state=1, created_at="2019-01-02 00:00:00", **codes),
        dict(order_id="o1", app_id="t", user_id="u", product_id="b", price="99999999999999999999.5", order_state=1, created_at="2019-01-02 00:00:00.0", **codes),
        dict(order_id="o3", app_id="t", user_id="u", product_id=None, price="N/A", order_state=0, created_at="NULL", **codes),
    ], EXPORT_SCHEMAS["shop_orders"])
    row = compute_feature(orders, ORDER_PROFILE).first()
    ms = 1546387200000
    assert row.latest_ordered_at == "2019-01-02 00:00:00" and row.latest_paid_at == ms
    assert row.latest_days_ordered_at == [0, ms, ms] and row.latest_days_paid_at == [str(ms)] * 2
    assert [json.loads(r).get("pid") for r in row.ordered_products] == [None, "a", "b"]
    assert [json.loads(r)["price"] for r in row.bought_products] == ["99999999999999999999", "-1"]
    assert row.transaction_number == 2


def test_order_profile_collects_one_list(spark, sf):
    plan = compute_feature(read_export(spark, sf, "shop_orders"), ORDER_PROFILE)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(") == 1
