"""Attribution, retargeting, renewals and attribute history against their expected-result SQL."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_matches_sql
from userprism.plans import members, orders, products

JOBS = {
    "viewed_not_bought": (products.viewed_not_bought, products.VIEWED_NOT_BOUGHT_SQL),
    "order_view_attribution": (orders.order_view_attribution, orders.ORDER_VIEW_ATTRIBUTION_SQL),
    "user_attribute_history": (members.user_attribute_history, members.USER_ATTRIBUTE_HISTORY_SQL),
    "membership_renewals_monthly": (members.membership_renewals_monthly, members.MEMBERSHIP_RENEWALS_MONTHLY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    job, sql = JOBS[name]
    assert assert_matches_sql(job(spark, root), root, sql) > 0


def test_last_event_before_looks_past_the_day_and_skips_later_events(spark):
    from userprism.operators.asof import last_event_before

    # Made-up events of two keys; a day has 86,400,000 ms.
    day = 86_400_000
    events = spark.createDataFrame(
        [("a", 5, 1), ("a", 5, 3), ("a", 5, None), ("a", 3 * day, 2), ("a", 3 * day + 9, 4), ("b", 7, None)],
        "k string, ms long, v int",
    )
    rows = spark.createDataFrame(
        [(1, "a", 4), (2, "a", 5), (3, "a", 2 * day), (4, "a", 3 * day + 8), (5, "b", 9 * day), (6, "c", 5),
         (7, "a", None), (8, None, 5), (9, "a", 2 * day)],
        "id int, k string, ms long",
    )
    got = {r.id: r.last and tuple(r.last) for r in last_event_before(rows, events, ["k"], "ms", ["v"]).collect()}
    assert got == {1: None, 2: (5, 3), 3: (5, 3), 4: (3 * day, 2), 5: (7, None), 6: None, 7: None, 8: None, 9: (5, 3)}
