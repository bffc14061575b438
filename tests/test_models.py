"""Models: held-out accuracy, nearest-centre brute force, brute-force CF scores."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Row
from pyspark.sql import functions as F

from userprism.operators.linked_items import best_linked
from userprism.plans import models
from userprism.sources.exports import read_content_products, read_export


def test_propensity_beats_chance_on_held_out_month(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    scored = models.purchase_propensity(spark, root)
    assert scored.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc > 0.6, auc


def test_propensity_features_ignore_rows_loaded_later(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    cutoff = dt.date(2019, 12, 1)
    loaded_later = F.col("statdate") >= "20191201"
    events, orders = models.behaviour_events(spark, root), read_export(spark, root, "shop_orders")
    assert orders.where(loaded_later & (F.col("created_at") < "2019-12-01")).count() > 0
    everything = models.propensity_features(events, orders, (cutoff,)).drop("label")
    known = models.propensity_features(events.where(~loaded_later), orders.where(~loaded_later), (cutoff,)).drop("label")
    assert known.count() > 0
    assert everything.exceptAll(known).count() == 0 and known.exceptAll(everything).count() == 0


def test_propensity_counts_match_brute_force(spark):
    # Made-up events and orders around two cutoffs.
    june, july = dt.date(2019, 6, 1), dt.date(2019, 7, 1)
    at = lambda text: int(dt.datetime.fromisoformat(text + "+00:00").timestamp() * 1000)
    events = spark.createDataFrame([
        ("t", "u", "view", at("2019-05-31T23:00:00"), "20190531"),
        ("t", "u", "view", at("2019-04-20T00:00:00"), "20190421"),
        ("t", "u", "view", at("2019-05-20T00:00:00"), "20190610"),
    ], "app_id string, user_id string, kind string, ms long, statdate string")
    base = dict(app_id="t", user_id="u", product_id="p", price="5", settle_status=2, use_collection=0, goods_type=0, ship_state=0)
    orders = spark.createDataFrame([
        Row(order_id="a", created_at="2019-05-10 00:00:00", updated_at="2019-05-10 00:00:00", order_state=0, statdate="20190511", **base),
        Row(order_id="a", created_at="2019-05-10 00:00:00", updated_at="2019-06-05 00:00:00", order_state=1, statdate="20190606", **base),
        Row(order_id="b", created_at="2019-06-09 00:00:00", updated_at="2019-06-09 00:00:00", order_state=1, statdate="20190610", **base),
    ])
    rows = {r.as_of: r for r in models.propensity_features(events, orders, (june, july)).collect()}
    first, second = rows[june], rows[july]
    assert (first.views_30, first.views_90, first.orders_90, first.paid_90, first.label) == (1, 2, 1, 0, 1)
    assert (second.views_30, second.views_90, second.orders_90, second.paid_90, second.label) == (0, 3, 2, 2, 0)


ORDER_FIELDS = (
    "order_id string, app_id string, user_id string, product_id string, price string, order_state int, settle_status int, "
    "use_collection int, goods_type int, ship_state int, created_at string, updated_at string, statdate string"
)
EVENT_FIELDS = "app_id string, user_id string, kind string, ms long, statdate string"


def test_propensity_follows_changed_orders(spark):
    # Made-up orders with up to four versions each, some delivered late or twice, some handed to another user.
    rng = random.Random(8)
    day = lambda n: dt.date(2019, 3, 1) + dt.timedelta(days=n)
    rows = []
    for order in range(150):
        created = rng.randrange(150)
        for _ in range(rng.randint(1, 4)):
            updated = created + rng.randrange(60)
            row = (f"o{order}", "t", f"u{rng.randrange(8)}", "p", "5", rng.randint(0, 1), 2, 0, 0, 0, f"{day(created)} 10:00:00",
                   f"{day(updated)} 10:00:00", f"{day(updated + rng.choice([1, 1, 40])):%Y%m%d}")
            rows += [row] * rng.choice([1, 1, 2])
    cutoffs = [dt.date(2019, m, 1) for m in (5, 6, 7)]
    got = models.propensity_features(spark.createDataFrame([], EVENT_FIELDS), spark.createDataFrame(rows, ORDER_FIELDS), tuple(cutoffs)).collect()

    def latest(known_by):
        best = {}
        for r in rows:
            version = (r[11], r[12], r[5], r[2])
            if (known_by is None or r[12] < f"{known_by:%Y%m%d}") and (r[0] not in best or version > best[r[0]][0]):
                best[r[0]] = (version, r[2], dt.date.fromisoformat(r[10][:10]), r[5] == 1)
        return [state[1:] for state in best.values()]

    want = {}
    for cut in cutoffs:
        later = latest(None if cut == cutoffs[-1] else cutoffs[-1])
        for user in {u for u, at, _ in latest(cut) if at < cut}:
            own = [(at, paid) for u, at, paid in latest(cut) if u == user and at < cut]
            label = any(u == user and paid and cut <= at < cut + dt.timedelta(days=30) for u, at, paid in later)
            recent = [paid for at, paid in own if at >= cut - dt.timedelta(days=90)]
            want[user, cut] = (len(recent), sum(recent), sum(paid for _, paid in own), label)
    assert len(want) > 20 and {w[3] for w in want.values()} == {True, False}
    assert {(r.user_id, r.as_of): (r.orders_90, r.paid_90, r.paid_all, r.label == 1) for r in got} == want


def test_propensity_copies_rows_to_cutoffs_after_the_last_shuffle(spark):
    events, orders = spark.createDataFrame([], EVENT_FIELDS), spark.createDataFrame([], ORDER_FIELDS)
    features = models.propensity_features(events, orders, (dt.date(2019, 6, 1), dt.date(2019, 7, 1)))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "Generate explode" in plan.split("Exchange")[0]


def test_segments_assign_nearest_centre(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    rows = models.user_segments(spark, root, k=3).collect()
    points = np.array([r.scaled for r in rows])
    labels = np.array([r.segment for r in rows])
    centres = np.array([points[labels == s].mean(axis=0) for s in sorted(set(labels))])
    nearest = np.argmin(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    ids = sorted(set(labels))
    assert (np.array([ids[i] for i in nearest]) == labels).mean() > 0.95


@pytest.mark.parametrize("max_items", [1000, 4, 0])
def test_recommendations_match_brute_force(spark, max_items):
    # Made-up interactions for the test: users of two tenants over products p and contents c.
    rng = random.Random(5)
    weights = {}
    for tenant in "st":
        for user in range(12):
            for item in rng.sample([f"p{i:02}" for i in range(20)] + ["c1", "c2"], rng.choice([1, 2, 3, 9])):
                weights[tenant, f"u{user}", item] = float(rng.randint(1, 3))
        # Two users alone hold a group of products, which then have equal scores.
        weights.update({(tenant, f"u{user}", f"q{i}"): 1.0 for user in (0, 1) for i in range(8) if user or i})
    rows = [(*key, w, key[2][0] != "c") for key, w in weights.items()]
    held = spark.createDataFrame(rows, "app_id string, user_id string, item string, weight double, is_product boolean")
    got = models.recommend_from_interactions(held, n=5, max_items=max_items).collect()

    owners = defaultdict(set)
    for tenant, user, item in weights:
        owners[tenant, item].add(user)
    want = {}
    for tenant, user in {key[:2] for key in weights}:
        own = {i: w for (t, u, i), w in weights.items() if (t, u) == (tenant, user)}
        scores = {
            q: sum(w * len(owners[t, q] & owners[t, p]) for p, w in own.items())
            for t, q in owners if t == tenant and q[0] != "c" and q not in own
        }
        best = sorted((-score, q) for q, score in scores.items() if score)[:5]
        want.update({(tenant, user, at + 1): (q, -score) for at, (score, q) in enumerate(best)})
    assert {(r.app_id, r.user_id, r.position): (r.product_id, r.score) for r in got} == want


def test_favourites_count_for_the_products_that_hold_them(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    links = read_content_products(spark, root).select("app_id", "content_id", "product_id").dropna()
    liked = read_export(spark, root, "favorites").select("app_id", "user_id", "content_id").dropna().join(links, ["app_id", "content_id"])
    pairs = {(r.app_id, r.user_id, r.product_id) for r in liked.collect()}
    found = {(r.app_id, r.user_id, r.item): r for r in models.interactions(spark, root).collect()}
    assert pairs and all(found[pair].is_product and found[pair].weight >= 2 for pair in pairs)


def test_recommendations_store_no_row_per_user_and_product(spark, monkeypatch):
    # Made-up interactions: 300 users hold 3 of 40 products each, so nearly all users are linked to nearly all products.
    rng = random.Random(3)
    rows = [("t", f"u{u}", f"p{p:02}", 1.0, True) for u in range(300) for p in rng.sample(range(40), 3)]
    stored = []

    def counted(df, name, write=models.materialize):
        stored.append((out := write(df, name)).count())
        return out

    monkeypatch.setattr(models, "materialize", counted)
    held = spark.createDataFrame(rows, "app_id string, user_id string, item string, weight double, is_product boolean")
    assert models.recommend_from_interactions(held, n=5).count() == 1500
    assert max(stored) <= 40 * 40


def test_best_linked_items_do_not_depend_on_blocks(spark):
    rng = random.Random(4)
    held = spark.createDataFrame([("t", f"u{u}", s, 1.0 + s % 3) for u in range(30) for s in rng.sample(range(1, 25), 4)], "t string, u string, source int, weight double")
    links = spark.createDataFrame([("t", s, q, rng.randint(1, 4)) for s in range(1, 25) for q in range(1, 25) if s != q], "t string, source int, target int, count int")
    whole = best_linked(held, links, "t", ["u"], 3).collect()
    parts = best_linked(held, links, "t", ["u"], 3, holdings_at_once=50, links_at_once=100).collect()
    assert len(whole) == 90 and sorted(whole) == sorted(parts)
