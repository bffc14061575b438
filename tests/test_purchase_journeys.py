"""Conversion, removal effects and purchase sequences against SQL and plain Python."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from tests.conftest import assert_matches_sql, duck
from userprism.plans import journeys


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_favorite_conversion(spark, root):
    assert assert_matches_sql(journeys.favorite_conversion(spark, root), root, journeys.FAVORITE_CONVERSION_SQL) > 10


def chance_of_order(steps, removed="nothing"):
    """By repeated steps from the start, with no equations."""
    at, reached = {"start": 1.0}, 0.0
    for _ in range(3000):
        following = defaultdict(float)
        for state, p in at.items():
            total = sum(steps[state].values())
            for to, n in steps[state].items():
                if to == "order":
                    reached += p * n / total
                elif to not in ("none", removed):
                    following[to] += p * n / total
        at = following
    return reached


def test_removal_effect(spark, root):
    _, events = duck(root, journeys.PATH_EVENTS_SQL)
    events = sorted((e for e in events if None not in e[:3]), key=lambda e: (*e[:4], e[4] is not None, e[4] or 0))
    steps, views = defaultdict(lambda: defaultdict(Counter)), Counter()
    for (app, _), history in groupby(events, key=lambda e: e[:2]):
        at = "start"
        for *_, ordered, kind in history:
            steps[app][at]["order" if ordered else kind] += 1
            views[app, kind] += not ordered
            at = "start" if ordered else kind
        if at != "start":
            steps[app][at]["none"] += 1
    got = {(r.app_id, r.client_type): (r.views, r.removal_effect) for r in journeys.client_type_removal_effect(spark, root).collect()}
    buying = {app for app, s in steps.items() if any("order" in to for to in s.values())}
    assert got.keys() == {k for k, n in views.items() if n and k[0] in buying}
    for (app, kind), (n, effect) in got.items():
        assert n == views[app, kind]
        assert effect == pytest.approx(1 - chance_of_order(steps[app], kind) / chance_of_order(steps[app]), abs=1e-6)


def test_frequent_sequences(spark, root):
    _, rows = duck(root, journeys.FIRST_PURCHASES_SQL)
    users = defaultdict(dict)
    for app, user, product, ms in rows:
        users[app, user][product] = ms
    buyers = Counter(app for app, _ in users)
    expected, level = {}, {(app, (p,)) for app, _, p, _ in rows}
    while level:
        counts = Counter()
        for (app, user), bought in users.items():
            for known, products in level:
                if known == app and all(p in bought for p in products):
                    times = [bought[p] for p in products]
                    if all(a < b for a, b in zip(times, times[1:])):
                        counts.update((app, (*products, p)) for p, ms in bought.items() if ms > times[-1])
        kept = {k: n for k, n in counts.items() if n >= 3 and n >= 0.01 * buyers[k[0]]}
        expected |= kept
        level = set(kept)
    got = {(r.app_id, tuple(r.products)): (r.users, r.buyers, r.share) for r in journeys.frequent_product_sequences(spark, root).collect()}
    assert got == {k: (n, buyers[k[0]], pytest.approx(n / buyers[k[0]])) for k, n in expected.items()}
