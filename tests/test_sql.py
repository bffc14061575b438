"""SQL functions and views give the same results as the DataFrame jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from userprism.functions.orders import is_paid, numeric_price
from userprism.functions.text import clean_sentinel
from userprism.functions.times import epoch_ms
from userprism.plans import features
from userprism.sql import functions as S
from tests.conftest import assert_matches_sql


def test_sql_feature_query_equals_job(spark, sf):
    assert_matches_sql(S.sql_feature_functions(spark, sf), sf, features.VISITED_PRODUCTS_FULL_SQL)


def test_scalar_functions_agree_with_columns(spark, data_root):
    root = os.path.join(data_root, "odd")
    S.register_feature_functions(spark)
    S.register_views(spark, root, ("shop_orders", "app_users"))
    by_sql = spark.sql(
        "SELECT order_id, epoch_ms(created_at) a, epoch_ms_or_zero(updated_at) b, numeric_price(price) c, "
        "is_paid(order_state, settle_status, use_collection, goods_type, ship_state) d FROM shop_orders"
    )
    by_col = S.read_export(spark, root, "shop_orders").select(
        "order_id", epoch_ms("created_at").alias("a"),
        F.coalesce(epoch_ms("updated_at"), F.lit(0).cast("bigint")).alias("b"),
        numeric_price("price").alias("c"), is_paid().alias("d"),
    )
    assert by_sql.exceptAll(by_col).count() == 0 and by_col.exceptAll(by_sql).count() == 0
    cleaned = spark.sql("SELECT clean_sentinel(wx_city) c FROM app_users")
    direct = S.read_export(spark, root, "app_users").select(clean_sentinel("wx_city").alias("c"))
    assert cleaned.exceptAll(direct).count() == 0


def test_sql_over_views_matches_dataframe(spark, sf):
    got = S.sql_over_views(spark, sf)
    visits = features.visit_activity_incremental(spark, sf)
    members = features.compute_feature(S.read_export(spark, sf, "member_purchases"), features.MEMBERSHIP)
    want = visits.join(
        members, (visits.app_id.eqNullSafe(members.app_id)) & (visits.user_id.eqNullSafe(members.user_id)), "left"
    ).select(visits.app_id, visits.user_id, F.size("latest_days_visited_at").cast("bigint"),
             "latest_visited_at", "svip_expire_at")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.count() > 0
    assert_matches_sql(got, sf, S.RECENT_VISITS_WITH_MEMBERSHIP_EXPECTED_SQL)
