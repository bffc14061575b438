"""Product reports over the product page log and current orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userprism.functions.orders import is_paid
from userprism.functions.times import duckdb_epoch_ms as _ms
from userprism.functions.times import epoch_ms
from userprism.operators.coviews import top_co_occurring
from userprism.operators.filters import filter_occurred_since
from userprism.operators.ranking import top_k_with_ties
from userprism.operators.sessions import SESSION_START, session_summaries
from userprism.operators.versions import ordered_row
from userprism.plans.orders import CURRENT_ORDERS_SQL, PAID_RULE_SQL, order_version_keys, paid_current_orders
from userprism.sources.exports import read_export

SESSION_GAP_MS = 1_800_000


def view_counts(views: DataFrame) -> DataFrame:
    """Views per (tenant, product), both non-null, every row counted."""
    return (
        views.where(F.col("app_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("app_id", "product_id")
        .agg(F.count("*").alias("views"))
    )


def top_viewed_products_per_tenant(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per tenant, the ``k`` most viewed products with ties kept."""
    counts = view_counts(read_export(spark, root, "product_views"))
    return top_k_with_ties(counts, ["app_id"], "views", k).select(
        "app_id", "product_id", "views", F.col("rank").cast("int")
    )


def _order_product_entries(orders: DataFrame) -> DataFrame:
    """(app_id, product_id, user_id, paid) per order: one entry for its current
    version and one per (tenant, product) any of its versions named, from a single
    grouped pass over the export."""
    per_order = orders.groupBy("order_id").agg(
        F.max(ordered_row(orders, order_version_keys())).alias("_best"),
        F.collect_set(F.struct("app_id", "product_id")).alias("_seen"),
    )
    cur = F.col("_best._row")
    codes = ("order_state", "settle_status", "use_collection", "goods_type", "ship_state")
    current = F.struct(
        cur["app_id"].alias("app_id"),
        cur["product_id"].alias("product_id"),
        cur["user_id"].alias("user_id"),
        is_paid(*[f"_best._row.{c}" for c in codes]).alias("paid"),
    )
    seen = F.transform(
        "_seen",
        lambda p: F.struct(
            p["app_id"].alias("app_id"),
            p["product_id"].alias("product_id"),
            F.lit(None).cast("string").alias("user_id"),
            F.lit(False).alias("paid"),
        ),
    )
    return per_order.select(F.explode(F.concat(F.array(current), seen)).alias("_e")).select("_e.*")


def product_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant product found in the view log or the order export: views, viewers,
    paid buyers, paid orders (current versions) and conversion."""
    both = F.col("app_id").isNotNull() & F.col("product_id").isNotNull()
    views = (
        read_export(spark, root, "product_views")
        .where(both)
        .groupBy("app_id", "product_id")
        .agg(F.count("*").alias("views"), F.countDistinct("user_id").alias("viewers"))
    )
    orders = (
        _order_product_entries(read_export(spark, root, "shop_orders"))
        .where(both)
        .groupBy("app_id", "product_id")
        .agg(
            F.countDistinct(F.when(F.col("paid"), F.col("user_id"))).alias("buyers"),
            F.count(F.when(F.col("paid"), 1)).alias("paid_orders"),
        )
    )
    joined = views.join(orders, ["app_id", "product_id"], "full_outer")
    zero = F.lit(0).cast("bigint")
    viewers = F.coalesce("viewers", zero)
    return joined.select(
        "app_id",
        "product_id",
        F.coalesce("views", zero).alias("views"),
        viewers.alias("viewers"),
        F.coalesce("buyers", zero).alias("buyers"),
        F.coalesce("paid_orders", zero).alias("paid_orders"),
        F.when(viewers > 0, F.coalesce("buyers", zero) / viewers).cast("double").alias("conversion"),
    )


def product_view_sessions(spark: SparkSession, root: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each user's product views split into sessions at gaps longer than ``gap_ms``."""
    views = read_export(spark, root, "product_views").select(
        "app_id", "user_id", "product_id", epoch_ms("visited_at").alias("ms")
    ).where(F.col("app_id").isNotNull() & F.col("user_id").isNotNull() & F.col("ms").isNotNull())
    sessions = session_summaries(views, ["app_id", "user_id"], "ms", "product_id", gap_ms)
    return sessions.select(
        "app_id",
        "user_id",
        F.timestamp_millis(SESSION_START).alias("session_start"),
        F.timestamp_millis("session_end_ms").alias("session_end"),
        F.col("events").cast("bigint").alias("views"),
        F.col("distinct_items").alias("distinct_products"),
    )


def approx_distinct_product_viewers(spark: SparkSession, root: str, rsd: float = 0.015) -> DataFrame:
    """Exact views and estimated distinct viewers per (tenant, product).

    HyperLogLog++ keeps a fixed-size sketch per product (about 6 KB at the default
    relative standard deviation), so the cost does not grow with viewer counts.
    """
    views = read_export(spark, root, "product_views").where(
        F.col("app_id").isNotNull() & F.col("product_id").isNotNull()
    )
    return views.groupBy("app_id", "product_id").agg(
        F.count("*").alias("views"),
        F.approx_count_distinct("user_id", rsd).alias("approx_viewers"),
    )


# -- expected results as DuckDB SQL, used by the tests ----------------------------------------------

TOP_VIEWED_PRODUCTS_PER_TENANT_SQL = """
SELECT * FROM (
  SELECT app_id, product_id, views,
         (rank() OVER (PARTITION BY app_id ORDER BY views DESC))::INT AS rank
  FROM (SELECT app_id, product_id, count(*) AS views FROM product_views
        WHERE app_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

PRODUCT_FUNNEL_SQL = f"""
WITH v AS (SELECT app_id, product_id, count(*) AS views, count(DISTINCT user_id) AS viewers
           FROM product_views WHERE app_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
     b AS (SELECT app_id, product_id, count(DISTINCT user_id) AS buyers, count(*) AS paid_orders
           FROM {CURRENT_ORDERS_SQL} c WHERE {PAID_RULE_SQL} AND app_id IS NOT NULL AND product_id IS NOT NULL
           GROUP BY ALL),
     k AS (SELECT app_id, product_id FROM product_views WHERE app_id IS NOT NULL AND product_id IS NOT NULL
           UNION
           SELECT app_id, product_id FROM shop_orders WHERE app_id IS NOT NULL AND product_id IS NOT NULL)
SELECT k.app_id, k.product_id, coalesce(views, 0) AS views, coalesce(viewers, 0) AS viewers,
       coalesce(buyers, 0) AS buyers, coalesce(paid_orders, 0) AS paid_orders,
       CASE WHEN coalesce(viewers, 0) > 0 THEN coalesce(buyers, 0) / viewers END::DOUBLE AS conversion
FROM k LEFT JOIN v ON k.app_id = v.app_id AND k.product_id = v.product_id
       LEFT JOIN b ON k.app_id = b.app_id AND k.product_id = b.product_id
"""

PRODUCT_VIEW_SESSIONS_SQL = f"""
WITH e AS (SELECT app_id, user_id, product_id, {_ms('visited_at')} AS ms FROM product_views
           WHERE app_id IS NOT NULL AND user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ms) OVER w IS NULL OR ms - lag(ms) OVER w > 1800000 THEN 1 ELSE 0 END AS s
      FROM e WHERE ms IS NOT NULL WINDOW w AS (PARTITION BY app_id, user_id ORDER BY ms)),
n AS (SELECT *, sum(s) OVER (PARTITION BY app_id, user_id ORDER BY ms ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT app_id, user_id, make_timestamp(min(ms) * 1000) AS session_start,
       make_timestamp(max(ms) * 1000) AS session_end, count(*) AS views,
       count(DISTINCT product_id) AS distinct_products
FROM n GROUP BY app_id, user_id, sid
"""


def related_products(
    spark: SparkSession, root: str, k: int = 5, max_products_per_user: int = 1000
) -> DataFrame:
    """Per product, the ``k`` products most often viewed by the same users (ties kept)."""
    views = read_export(spark, root, "product_views").where(
        F.col("app_id").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
    top = top_co_occurring(views, "app_id", "user_id", "product_id", k, max_products_per_user)
    return top.select(
        "app_id", "product_id", "related_product_id", F.col("co").alias("co_viewers"), "rank"
    )


RELATED_PRODUCTS_SQL = """
WITH d AS (SELECT DISTINCT app_id, user_id, product_id FROM product_views
           WHERE app_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL),
p AS (SELECT a.app_id, a.product_id, b.product_id AS related_product_id, count(*) AS co_viewers
      FROM d a JOIN d b ON a.app_id = b.app_id AND a.user_id = b.user_id AND a.product_id <> b.product_id
      GROUP BY ALL)
SELECT * FROM (SELECT *, (rank() OVER (PARTITION BY app_id, product_id ORDER BY co_viewers DESC))::INT AS rank FROM p)
WHERE rank <= 5
"""


def viewed_not_bought(
    spark: SparkSession, root: str, since: str = "2019-12-01 00:00:00"
) -> DataFrame:
    """Retargeting list: products a user viewed after ``since`` and never bought.

    A paid current order of the same tenant, user and product takes the product off the
    list, whenever it was placed.
    """
    key = ["app_id", "user_id", "product_id"]
    named = F.col("app_id").isNotNull() & F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    views = filter_occurred_since(read_export(spark, root, "product_views").where(named), "visited_at", since)
    recent = views.groupBy(*key).agg(
        F.count("*").alias("recent_views"), F.timestamp_millis(F.max(epoch_ms("visited_at"))).alias("last_viewed_at")
    )
    bought = paid_current_orders(read_export(spark, root, "shop_orders")).select(*key)
    return recent.join(bought, key, "left_anti")


VIEWED_NOT_BOUGHT_SQL = f"""
SELECT app_id, user_id, product_id, count(*) AS recent_views, make_timestamp(max(ms) * 1000) AS last_viewed_at
FROM (SELECT *, {_ms('visited_at')} AS ms FROM product_views) v
WHERE ms > 1575158400000 AND app_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {CURRENT_ORDERS_SQL} c WHERE {PAID_RULE_SQL} AND c.app_id = v.app_id
                  AND c.user_id = v.user_id AND c.product_id = v.product_id)
GROUP BY ALL
"""
