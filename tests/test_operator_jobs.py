"""Each building-block operator over a real export against expected-result SQL."""

from __future__ import annotations

import os

import pytest

from userprism.plans import operator_jobs as O
from tests.conftest import assert_matches_sql

CASES = [
    (O.order_times_epoch_ms, O.ORDER_TIMES_EPOCH_MS_SQL),
    (O.order_times_epoch_ms_or_null, O.ORDER_TIMES_EPOCH_MS_OR_NULL_SQL),
    (O.visits_with_user_key, O.VISITS_WITH_USER_KEY_SQL),
    (O.users_with_birth_parts, O.USERS_WITH_BIRTH_PARTS_SQL),
    (O.views_with_records, O.VIEWS_WITH_RECORDS_SQL),
    (O.favorites_changed_since, O.FAVORITES_CHANGED_SINCE_SQL),
    (O.visits_since, O.VISITS_SINCE_SQL),
    (O.orders_in_recent_days, O.ORDERS_IN_RECENT_DAYS_SQL),
    (O.checkins_since_yesterday, O.CHECKINS_SINCE_YESTERDAY_SQL),
    (O.latest_expiry_per_user, O.LATEST_EXPIRY_PER_USER_SQL),
    (O.visit_times_per_user, O.VISIT_TIMES_PER_USER_SQL),
    (O.favorite_history_per_user, O.FAVORITE_HISTORY_PER_USER_SQL),
    (O.paid_times_per_user, O.PAID_TIMES_PER_USER_SQL),
    (O.bought_products_per_user, O.BOUGHT_PRODUCTS_PER_USER_SQL),
    (O.latest_order_time_per_user, O.LATEST_ORDER_TIME_PER_USER_SQL),
    (O.latest_visit_ms_per_user, O.LATEST_VISIT_MS_PER_USER_SQL),
    (O.order_amount_per_user, O.ORDER_AMOUNT_PER_USER_SQL),
    (O.priced_orders_per_user, O.PRICED_ORDERS_PER_USER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_operator_job_matches_expected_sql(spark, data_root, folder, job, sql):
    root = os.path.join(data_root, folder)
    assert_matches_sql(job(spark, root), root, sql)
