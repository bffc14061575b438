"""Histories before orders against expected-result SQL, and what pseudonymised copies hold."""

from __future__ import annotations

import hashlib
import hmac
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql
from userprism.plans.pseudonyms import PERSONAL_COLUMNS, pseudonymised_exports, user_token
from userprism.plans.training import ORDER_TRAINING_FEATURES_SQL, features_before_orders, order_training_features
from userprism.sources.exports import EXPORT_SCHEMAS, RAW_TABLES, export_path, read_export


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_order_training_features(spark, root):
    assert assert_matches_sql(order_training_features(spark, root), root, ORDER_TRAINING_FEATURES_SQL) > 50


def test_an_orders_own_earlier_rows_do_not_count(spark):
    """Made-up versions of orders whose creation time changes between deliveries."""

    def order(order_id, created, statdate):
        row = dict.fromkeys(EXPORT_SCHEMAS["shop_orders"].names) | {"order_id": order_id, "app_id": "a", "user_id": "u"}
        return tuple((row | {"created_at": created, "updated_at": created, "statdate": statdate}).values())

    orders = spark.createDataFrame(
        [
            order("x", "2019-01-01 00:00:00", "1"),
            order("y", "2019-01-02 00:00:00", "2"),
            order("y", "2019-01-02 08:00:00", "3"),
            order("y", "2019-01-04 00:00:00", "4"),
            order("z", "2019-01-04 00:00:00", "4"),
        ],
        EXPORT_SCHEMAS["shop_orders"],
    )
    others = [spark.createDataFrame([], EXPORT_SCHEMAS[t]) for t in ("product_views", "page_visits", "favorites")]
    rows = {r.order_id: (r.orders_before, str(r.last_seen_at)) for r in features_before_orders(orders, *others).collect()}
    assert rows == {"x": (0, "None"), "y": (1, "2019-01-01 00:00:00"), "z": (2, "2019-01-02 08:00:00")}


def test_repeated_views_and_missing_products(spark):
    """Made-up rows: each repeated view counts, one without a product only for its user, one without a user nowhere."""
    order = dict.fromkeys(EXPORT_SCHEMAS["shop_orders"].names) | {"app_id": "a", "user_id": "u", "created_at": "2019-01-02 00:00:10", "statdate": "1"}
    bought = [tuple((order | {"order_id": i, "product_id": p}).values()) for i, p in (("x", "p"), ("y", None))]
    seen = [("u", "p", "2019-01-02 00:00:09")] * 3 + [("u", None, "2019-01-01 00:00:00")] * 2 + [("u", "p", "2019-01-02 00:00:10"), (None, "p", "2019-01-01 00:00:00")]
    views = [("a", user, product, at, 1, None, "1") for user, product, at in seen]
    exports = {"shop_orders": bought, "product_views": views, "page_visits": [], "favorites": []}
    found = features_before_orders(*(spark.createDataFrame(rows, EXPORT_SCHEMAS[table]) for table, rows in exports.items()))
    assert {r.order_id: (r.views_before, r.product_views_before, str(r.last_seen_at)) for r in found.collect()} == {
        "x": (5, 3, "2019-01-02 00:00:09"), "y": (5, 0, "2019-01-02 00:00:09"),
    }


def test_views_are_shuffled_only_to_be_searched(spark, sf):
    plan = order_training_features(spark, sf)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("product_id" in line.split("Aggregate [")[1].split("]")[0] for line in grouped)


def test_token_is_a_keyed_hash(spark):
    pairs = [("a", "bc"), ("ab", "c"), (None, "c"), ("", "c"), ("é", "ü"), ("a", None), ("a", "")]
    got = spark.createDataFrame(pairs, "app_id string, user_id string").select("*", user_token("s").alias("t")).collect()
    key = hashlib.sha256(b"s").digest()
    for app, user, token in got:
        text = f"{-1 if app is None else len(app)}:{app or ''}{user}"
        assert token == (None if user is None else hmac.new(key, text.encode(), "sha256").hexdigest())
    assert len({r.t for r in got}) == len(pairs)


def test_copies_hold_no_users_and_keep_everything_else(spark, root, scratch):
    counts = pseudonymised_exports(spark, root, "made-up secret", scratch).collect()
    users = Counter()
    for table in RAW_TABLES:
        user = "answer_user_id" if table == "exercise_answers" else "user_id"
        source, copy = read_export(spark, root, table), spark.read.parquet(export_path(scratch, table))
        hidden = PERSONAL_COLUMNS.get(table, ())
        assert user not in copy.columns and all(copy.where(F.col(c).isNotNull()).isEmpty() for c in hidden)
        rest = [c for c in source.columns if c != user and c not in hidden]
        assert source.select(*rest, F.col(user).isNull()).exceptAll(copy.select(*rest, F.col("user_token").isNull())).isEmpty()
        assert source.count() == copy.count()
        for app, name, n in source.where(F.col(user).isNotNull()).groupBy("app_id", user).count().collect():
            users[app, name, table] = n
    keys = {(app, name) for app, name, _ in users}
    want = Counter((app, *(users[app, name, t] for t in RAW_TABLES)) for app, name in keys)
    assert Counter((r.app_id, *(r[t] for t in RAW_TABLES)) for r in counts) == want
    assert len({r.user_token for r in counts}) == len(keys)


def test_secrets_decide_tokens(spark, sf):
    tokens = [{r.user_token for r in pseudonymised_exports(spark, sf, s).collect()} for s in ("one", "one", "two", None)]
    assert tokens[0] == tokens[1] and not tokens[0] & tokens[2] and not tokens[0] & tokens[3]
