"""Order, product, activity, membership and quality jobs against expected-result SQL."""

from __future__ import annotations

import os
import unicodedata

import pytest

from userprism.plans import activity, members, orders, products, quality
from userprism.sources.exports import ACTIVITY_TABLES, EXPORT_SCHEMAS, export_path
from tests.conftest import assert_matches_sql, duck

CASES = [
    (orders.conform_shop_orders, orders.CONFORM_SHOP_ORDERS_SQL),
    (orders.filter_paid_orders, orders.FILTER_PAID_ORDERS_SQL),
    (orders.order_versions_latest, orders.ORDER_VERSIONS_LATEST_SQL),
    (orders.paid_order_totals, orders.PAID_ORDER_TOTALS_SQL),
    (orders.rfm_profile, orders.RFM_PROFILE_SQL),
    (orders.tenant_daily_revenue, orders.TENANT_DAILY_REVENUE_SQL),
    (orders.newly_paid_orders, orders.NEWLY_PAID_ORDERS_SQL),
    (products.top_viewed_products_per_tenant, products.TOP_VIEWED_PRODUCTS_PER_TENANT_SQL),
    (products.product_funnel, products.PRODUCT_FUNNEL_SQL),
    (products.product_view_sessions, products.PRODUCT_VIEW_SESSIONS_SQL),
    (activity.tenant_daily_activity, activity.TENANT_DAILY_ACTIVITY_SQL),
    (activity.weekly_retention_cohorts, activity.WEEKLY_RETENTION_COHORTS_SQL),
    (activity.learning_engagement_weekly, activity.LEARNING_ENGAGEMENT_WEEKLY_SQL),
    (activity.exam_score_summary, activity.EXAM_SCORE_SUMMARY_SQL),
    (activity.community_growth_monthly, activity.COMMUNITY_GROWTH_MONTHLY_SQL),
    (activity.checkin_streaks, activity.CHECKIN_STREAKS_SQL),
    (activity.user_last_activity, activity.USER_LAST_ACTIVITY_SQL),
    (activity.inactive_users, activity.INACTIVE_USERS_SQL),
    (activity.multi_source_user_counts, activity.MULTI_SOURCE_USER_COUNTS_SQL),
    (activity.exercise_answer_lengths, activity.EXERCISE_ANSWER_LENGTHS_SQL),
    (members.active_members_by_tenant, members.ACTIVE_MEMBERS_BY_TENANT_SQL),
    (members.membership_expiry_changes, members.MEMBERSHIP_EXPIRY_CHANGES_SQL),
    (members.favorite_current_state, members.FAVORITE_CURRENT_STATE_SQL),
    (members.clean_sentinels, members.CLEAN_SENTINELS_SQL),
    (members.multi_tenant_users, members.MULTI_TENANT_USERS_SQL),
    (members.preview_features, members.PREVIEW_FEATURES_SQL),
    (quality.export_quality_report, quality.EXPORT_QUALITY_REPORT_SQL),
    (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (quality.duplicate_row_report, quality.DUPLICATE_ROW_REPORT_SQL),
    (quality.quarantine_invalid_views, quality.QUARANTINE_INVALID_VIEWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_expected_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, root), root, sql)


def test_last_activity_of_ties_unknown_users_and_invalid_times(spark, scratch):
    """Made-up events: (user, time) in the export named."""
    events = {
        "page_visits": [("tie", "2019-01-02 00:00:00"), ("tie", "2019-01-02 00:00:00"), (None, "2019-01-01 00:00:00"), ("bad", "NULL")],
        "favorites": [("tie", "2019-01-02 00:00:00"), ("old", "1960-01-01 00:00:00"), ("bad", None)],
        "exam_entries": [("tie", "2019-01-01 00:00:00"), ("old", "not a time")],
    }
    for table, (user, time) in ACTIVITY_TABLES.items():
        empty = dict.fromkeys(EXPORT_SCHEMAS[table].names)
        rows = [tuple((empty | {"app_id": "a", user: who, time: at}).values()) for who, at in events.get(table, [])]
        spark.createDataFrame(rows, EXPORT_SCHEMAS[table]).write.parquet(export_path(scratch, table))
    found = {r.user_id: (r.last_activity_ms, r.last_source) for r in activity.user_last_activity(spark, scratch).collect()}
    assert found == {
        "tie": (1546387200000, "favorites"), None: (1546300800000, "page_visits"), "old": (-315619200000, "favorites"), "bad": (None, None),
    }


def _blank(s):
    return s is None or s == "NULL" or not s.strip(activity.WHITE_SPACE_CHARS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exercise_answer_lengths_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    _, rows = duck(root, "SELECT app_id, exercise_id, content FROM exercise_answers "
                         "WHERE app_id IS NOT NULL AND exercise_id IS NOT NULL")
    want: dict = {}
    for app, ex, content in rows:
        w = want.setdefault((app, ex), [0, 0, []])
        w[0] += 1
        if _blank(content):
            w[1] += 1
        else:
            w[2].append(len(unicodedata.normalize("NFC", content).strip(activity.WHITE_SPACE_CHARS)))
    got = {
        (r.app_id, r.exercise_id): r for r in activity.exercise_answer_lengths(spark, root).collect()
    }
    assert set(got) == set(want)
    for k, (n, blank, lengths) in want.items():
        r = got[k]
        assert (r.answers, r.blank_answers) == (n, blank)
        assert r.max_length == (max(lengths) if lengths else None)
        if lengths:
            assert abs(r.avg_length - sum(lengths) / len(lengths)) < 1e-9
        else:
            assert r.avg_length is None


def test_streak_edge_cases(spark):
    from userprism.operators.streaks import day_streaks
    import datetime as dt

    d = dt.date
    rows = [("a", d(2019, 1, 1)), ("a", d(2019, 1, 2)), ("a", d(2019, 1, 2)), ("a", d(2019, 1, 3)),
            ("a", d(2019, 1, 10)), ("a", d(2019, 1, 11)), ("b", d(2019, 5, 5))]
    df = spark.createDataFrame(rows, "k string, day date")
    got = {r.k: r for r in day_streaks(df, ["k"]).collect()}
    assert (got["a"].check_in_days, got["a"].longest_streak, got["a"].streak_at_end) == (5, 3, 2)
    assert got["a"].last_day == d(2019, 1, 11)
    assert (got["b"].check_in_days, got["b"].longest_streak, got["b"].streak_at_end) == (1, 1, 1)


def test_funnel_counts_every_ordered_product(spark, scratch):
    # Made-up exports: product p1 is only viewed, p2 only in an unpaid order, and
    # order o3 changed its product from p3 to p4 in a paid later version.
    import os as _os

    from userprism.sources.exports import EXPORT_SCHEMAS

    root = _os.path.join(scratch, "exports")
    views = [("t", "u1", "p1", "2019-01-01 00:00:00", 1, "/p", "20190102")]
    orders = [
        ("o2", "t", "u2", "p2", "10", 0, 0, 0, 0, 0, "2019-01-01 00:00:00", "2019-01-01 00:00:00", "20190102"),
        ("o3", "t", "u3", "p3", "10", 0, 0, 0, 0, 0, "2019-01-01 00:00:00", "2019-01-01 00:00:00", "20190102"),
        ("o3", "t", "u3", "p4", "10", 1, 2, 0, 0, 0, "2019-01-01 00:00:00", "2019-01-02 00:00:00", "20190103"),
    ]
    spark.createDataFrame(views, EXPORT_SCHEMAS["product_views"]).write.parquet(_os.path.join(root, "product_views.parquet"))
    spark.createDataFrame(orders, EXPORT_SCHEMAS["shop_orders"]).write.parquet(_os.path.join(root, "shop_orders.parquet"))
    got = {r.product_id: (r.views, r.viewers, r.buyers, r.paid_orders, r.conversion)
           for r in products.product_funnel(spark, root).collect()}
    assert got == {
        "p1": (1, 1, 0, 0, 0.0),
        "p2": (0, 0, 0, 0, None),
        "p3": (0, 0, 0, 0, None),
        "p4": (0, 0, 1, 1, None),
    }
