"""Identity groups against a union-find brute force; sketches against exact counts."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from userprism.plans import activity, members, orders, products
from tests.conftest import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_user_attributes_latest(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_matches_sql(members.user_attributes_latest(spark, root), root, members.USER_ATTRIBUTES_LATEST_SQL)


def _components(root):
    _, rows = duck(root, "SELECT app_id, user_id, phone, wx_account FROM app_users "
                         "WHERE app_id IS NOT NULL AND user_id IS NOT NULL")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = defaultdict(list)
    for app, user, phone, acct in rows:
        node = (app, user)
        parent.setdefault(node, node)
        if phone:
            owners[("phone", phone)].append(node)
        if acct:
            owners[("account", acct)].append(node)
    for nodes in owners.values():
        for n in nodes[1:]:
            union(nodes[0], n)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    out = {}
    for g in groups.values():
        least = min(g, key=lambda n: (n[0].encode(), n[1].encode()))
        for n in g:
            out[n] = (least, len(g))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_groups_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    want = _components(root)
    got = {
        (r.app_id, r.user_id): ((r.group_app_id, r.group_user_id), r.group_size)
        for r in members.cross_tenant_identity_groups(spark, root).collect()
    }
    assert got == want
    assert any(size > 1 for _, size in want.values())
    assert_matches_sql(members.cross_tenant_identity_groups(spark, root), root, members.CROSS_TENANT_IDENTITY_GROUPS_SQL)


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_daily_unique_visitors(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    exact = {(r.app_id, r.day): r for r in activity.tenant_daily_activity(spark, root).collect()}
    approx = {(r.app_id, r.day): r for r in activity.approx_daily_unique_visitors(spark, root).collect()}
    assert set(exact) == set(approx)
    for k, r in approx.items():
        assert r.visits == exact[k].visits
        assert _within(r.approx_visitors, exact[k].visitors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_product_viewers(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    _, rows = duck(root, "SELECT app_id, product_id, count(*), count(DISTINCT user_id) FROM product_views "
                         "WHERE app_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL")
    exact = {(a, p): (n, u) for a, p, n, u in rows}
    got = {(r.app_id, r.product_id): r for r in products.approx_distinct_product_viewers(spark, root).collect()}
    assert set(got) == set(exact)
    for k, r in got.items():
        assert r.views == exact[k][0] and _within(r.approx_viewers, exact[k][1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_order_price_quantiles(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    paid = orders.paid_current_orders(orders.read_export(spark, root, "shop_orders"))
    lists = defaultdict(list)
    for r in paid.where("amount IS NOT NULL AND app_id IS NOT NULL").select("app_id", "amount").collect():
        lists[r.app_id].append(float(r.amount))
    got = {r.app_id: r for r in orders.approx_order_price_quantiles(spark, root).collect()}
    assert set(got) == set(lists)
    for app, prices in lists.items():
        prices.sort()
        n = len(prices)
        r = got[app]
        assert r.priced_orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = max(1, -(-int(q * n * 1000) // 1000))
            slack = 0.01 * n
            window = [p for i, p in enumerate(prices, 1) if abs(i - target) <= slack + 1]
            assert v in window
