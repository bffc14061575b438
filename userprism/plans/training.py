"""Training rows for purchase models: what a buyer had done before each order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userprism.functions.orders import is_paid
from userprism.functions.times import duckdb_epoch_ms as _ms
from userprism.functions.times import epoch_ms
from userprism.operators.asof import totals_before
from userprism.plans.orders import CURRENT_ORDERS_SQL, PAID_RULE_SQL, current_orders
from userprism.sources.exports import read_export

USER = ["app_id", "user_id"]


def _timed(rows: DataFrame, time: str, *others: str) -> DataFrame:
    """Rows of known users at a valid time, as user key, ``ms`` and ``others``."""
    known = rows.where("app_id is not null and user_id is not null")
    return known.select(*USER, epoch_ms(time).alias("ms"), *others).where("ms is not null")


def _order_moments(orders: DataFrame) -> DataFrame:
    """``order_mark`` for each second in which a user key has order rows.

    It holds the second, the order if there is only one then, and the latest earlier
    second with a row of any other order. That tells when a user last ordered anything
    but a given order. A user's window holds at most one row for each second.
    """
    seconds = orders.groupBy(*USER, "ms").agg(F.min("order_id").alias("a"), F.max("order_id").alias("b"))
    in_time = Window.partitionBy(*USER).orderBy("ms")
    alone = seconds.select(*USER, "ms", F.when(F.col("a") == F.col("b"), F.col("a")).alias("only"))
    previous = alone.withColumns({"_ms": F.lag("ms").over(in_time), "_only": F.lag("only").over(in_time)})
    same = F.coalesce(F.col("only") == F.col("_only"), F.lit(False))
    other = F.last(F.when(~same, F.struct("_ms")), ignorenulls=True).over(in_time)
    return previous.withColumn("_other", other).select(
        *USER, "ms", F.struct("ms", "only", F.col("_other._ms").alias("other_ms")).alias("order_mark")
    )


def features_before_orders(orders: DataFrame, views: DataFrame, visits: DataFrame, favorites: DataFrame) -> DataFrame:
    """Each current order with a valid creation time and its user key's history before it.

    Only what happened in an earlier second counts, so no column knows the order itself or
    anything later. ``orders_before`` counts other orders and ``favorites_before`` favourites
    once, from their first row on; views and visits count every row. ``last_seen_at`` is the
    latest moment among all rows counted. A null product matches no view.
    """
    ordered = _timed(orders, "created_at", "order_id")
    first_rows = ordered.groupBy(*USER, "order_id").agg(F.min("ms").alias("first_ms"))
    viewed = _timed(views, "visited_at", "product_id")
    liked = _timed(favorites, "created_at", "id")

    seen_ms = F.col("ms").alias("seen_ms")
    seen = [
        viewed.select(*USER, "ms", F.lit(1).alias("views"), seen_ms),
        _timed(visits, "visited_at").select(*USER, "ms", F.lit(1).alias("visits"), seen_ms),
        liked.select(*USER, "ms", seen_ms),
        liked.groupBy(*USER, "id").agg(F.min("ms").alias("ms")).select(*USER, "ms", F.lit(1).alias("favorites")),
        first_rows.select(*USER, F.col("first_ms").alias("ms"), F.lit(1).alias("orders")),
        _order_moments(ordered),
    ]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), seen)

    asked = current_orders(orders).select("order_id", *USER, "product_id", epoch_ms("created_at").alias("ms"), is_paid().alias("paid"))
    asked = asked.where("ms is not null").join(first_rows, [*USER, "order_id"], "left")
    by_user = totals_before(asked, events, USER, "ms", ["orders", "views", "visits", "favorites"], ["seen_ms", "order_mark"])
    of_product = viewed.where("product_id is not null").withColumn("product_views", F.lit(1))
    found = totals_before(by_user, of_product, [*USER, "product_id"], "ms", ["product_views"])

    own_before = F.coalesce(F.col("first_ms") < F.col("ms"), F.lit(False)).cast("bigint")
    own_mark = F.coalesce(F.col("order_mark.only") == F.col("order_id"), F.lit(False))
    other_order_ms = F.when(own_mark, F.col("order_mark.other_ms")).otherwise(F.col("order_mark.ms"))
    return found.select(
        "order_id", *USER, "product_id",
        F.timestamp_millis("ms").alias("ordered_at"),
        "paid",
        (F.col("orders") - own_before).alias("orders_before"),
        F.col("views").alias("views_before"),
        F.col("product_views").alias("product_views_before"),
        F.col("visits").alias("visits_before"),
        F.col("favorites").alias("favorites_before"),
        F.timestamp_millis(F.greatest("seen_ms", other_order_ms)).alias("last_seen_at"),
    )


def order_training_features(spark: SparkSession, root: str) -> DataFrame:
    """Training table for purchase models: each order with its buyer's history until then."""
    return features_before_orders(*(read_export(spark, root, t) for t in ("shop_orders", "product_views", "page_visits", "favorites")))


ORDER_TRAINING_FEATURES_SQL = f"""
WITH o AS (SELECT order_id, app_id, user_id, product_id, {PAID_RULE_SQL} AS paid, {_ms('created_at')} AS t
           FROM {CURRENT_ORDERS_SQL} c WHERE {_ms('created_at')} IS NOT NULL),
e AS (SELECT 'order' AS kind, app_id, user_id, order_id AS item, {_ms('created_at')} AS ms FROM shop_orders
      UNION ALL SELECT 'view', app_id, user_id, product_id, {_ms('visited_at')} FROM product_views
      UNION ALL SELECT 'visit', app_id, user_id, NULL, {_ms('visited_at')} FROM page_visits
      UNION ALL SELECT 'favorite', app_id, user_id, id::VARCHAR, {_ms('created_at')} FROM favorites)
SELECT o.order_id, o.app_id, o.user_id, o.product_id, make_timestamp(o.t * 1000) AS ordered_at, o.paid,
       count(DISTINCT e.item) FILTER (WHERE e.kind = 'order') AS orders_before,
       count(*) FILTER (WHERE e.kind = 'view') AS views_before,
       count(*) FILTER (WHERE e.kind = 'view' AND e.item = o.product_id) AS product_views_before,
       count(*) FILTER (WHERE e.kind = 'visit') AS visits_before,
       count(DISTINCT e.item) FILTER (WHERE e.kind = 'favorite') AS favorites_before,
       make_timestamp(max(e.ms) * 1000) AS last_seen_at
FROM o LEFT JOIN e ON e.app_id = o.app_id AND e.user_id = o.user_id AND e.ms < o.t
     AND NOT (e.kind = 'order' AND e.item = o.order_id)
GROUP BY ALL
"""
