"""Order jobs: typed export, paid filter, current versions and paid-only reports.

Orders come back as new rows when they change (for example once paid), and some rows
are re-delivered unchanged. Spending reports therefore start from the current version
of each order (``order_versions_latest``); the per-user order profile in
``plans.features`` counts every row, as the published feature always has.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userprism.functions.orders import is_paid, numeric_price
from userprism.functions.times import duckdb_epoch_ms as _ms
from userprism.functions.times import epoch_ms, time_moment, utc_date
from userprism.operators.asof import last_event_before
from userprism.operators.filters import filter_paid_orders as _paid_rows
from userprism.operators.versions import first_and_latest_version, latest_version
from userprism.sources.exports import read_export

ORDER_COLUMNS = (
    "order_id", "app_id", "user_id", "product_id", "price", "order_state", "settle_status",
    "use_collection", "goods_type", "ship_state", "created_at", "updated_at", "statdate",
)

def order_version_keys() -> list:
    """Version order of an order row: update time (invalid as 0), load day, then every
    remaining column; the greatest is current, nulls lowest."""
    return [
        F.coalesce(epoch_ms("updated_at"), F.lit(0).cast("bigint")),
        F.col("statdate"),
        *[F.col(c) for c in ("order_state", "settle_status", "use_collection", "goods_type",
                             "ship_state", "price", "product_id", "created_at", "app_id",
                             "user_id", "updated_at")],
    ]


def conform_orders(orders: DataFrame) -> DataFrame:
    """Typed orders: exact decimal prices and UTC moments; nothing is dropped."""
    return orders.select(
        "order_id", "app_id", "user_id", "product_id",
        numeric_price("price").alias("price"),
        "order_state", "settle_status", "use_collection", "goods_type", "ship_state",
        time_moment("created_at").alias("created_at"),
        time_moment("updated_at").alias("updated_at"),
        "statdate",
    )


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per order id: its current version, all columns unchanged."""
    return latest_version(orders, ["order_id"], order_version_keys())


def paid_current_orders(orders: DataFrame) -> DataFrame:
    """Current versions that satisfy the paid rule, with ``amount`` (numeric price)
    and ``created_ms`` (valid creation time or null)."""
    return _paid_rows(current_orders(orders)).select(
        "*",
        numeric_price("price").alias("amount"),
        epoch_ms("created_at").alias("created_ms"),
    )


def conform_shop_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order export with parsed times, decimal prices and integer codes."""
    return conform_orders(read_export(spark, root, "shop_orders"))


def filter_paid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every paid order row, unchanged, repeats kept."""
    return _paid_rows(read_export(spark, root, "shop_orders"))


def order_versions_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every order."""
    return current_orders(read_export(spark, root, "shop_orders"))


def paid_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Paid-only spending per user key over current order versions."""
    paid = paid_current_orders(read_export(spark, root, "shop_orders"))
    return paid.groupBy("app_id", "user_id").agg(
        F.count("*").alias("paid_orders"),
        F.sum("amount").cast("decimal(38,6)").alias("paid_amount"),
        F.timestamp_millis(F.min("created_ms")).alias("first_paid_at"),
        F.timestamp_millis(F.max("created_ms")).alias("last_paid_at"),
    )


def rfm_profile(
    spark: SparkSession, root: str, as_of: _dt.date | str = _dt.date(2020, 1, 1)
) -> DataFrame:
    """Recency (days), frequency and monetary value per buying user key."""
    as_of = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    paid = paid_current_orders(read_export(spark, root, "shop_orders")).where(
        F.col("created_ms").isNotNull()
    )
    agg = paid.groupBy("app_id", "user_id").agg(
        F.max("created_ms").alias("_last"),
        F.count("*").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(38,6)")).cast("decimal(38,6)").alias(
            "monetary"
        ),
    )
    return agg.select(
        "app_id",
        "user_id",
        F.datediff(F.lit(as_of), utc_date("_last")).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def tenant_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and UTC day: paid current orders, distinct buyers and revenue."""
    paid = paid_current_orders(read_export(spark, root, "shop_orders")).where(
        F.col("created_ms").isNotNull()
    )
    return paid.groupBy("app_id", utc_date("created_ms").alias("day")).agg(
        F.count("*").alias("paid_orders"),
        F.countDistinct("user_id").alias("buyers"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(38,6)")).cast("decimal(38,6)").alias(
            "revenue"
        ),
    )


def newly_paid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders first delivered unpaid whose current version is paid."""
    orders = read_export(spark, root, "shop_orders")
    versions = first_and_latest_version(orders, ["order_id"], order_version_keys())
    first_paid = is_paid(*[f"first.{c}" for c in ("order_state", "settle_status", "use_collection", "goods_type", "ship_state")])
    last_paid = is_paid(*[f"latest.{c}" for c in ("order_state", "settle_status", "use_collection", "goods_type", "ship_state")])
    return versions.where(~first_paid & last_paid).select(
        "order_id",
        F.col("latest.app_id").alias("app_id"),
        F.col("latest.user_id").alias("user_id"),
        F.col("first.updated_at").alias("first_updated_at"),
        F.col("latest.updated_at").alias("paid_updated_at"),
    )


def approx_order_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of paid current order prices per tenant.

    ``percentile_approx`` keeps a bounded sketch per tenant; the rank error is at most
    ``1 / accuracy`` of the tenant's order count.
    """
    paid = paid_current_orders(read_export(spark, root, "shop_orders")).where(
        F.col("amount").isNotNull() & F.col("app_id").isNotNull()
    )
    return paid.groupBy("app_id").agg(
        F.count("*").alias("priced_orders"),
        F.percentile_approx("amount", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("amount", 0.9, accuracy).cast("double").alias("p90"),
    )


# -- expected results as DuckDB SQL, used by the tests ----------------------------------------------

PAID_RULE_SQL = (
    "(coalesce(order_state,0)=1 AND (coalesce(settle_status,0)=2 OR "
    "(coalesce(use_collection,0)=0 AND (coalesce(goods_type,0)<>1 OR coalesce(ship_state,0)<=0))))"
)
_ORDER = (
    f"coalesce({_ms('updated_at')}, 0) DESC, statdate DESC NULLS LAST, order_state DESC NULLS LAST, "
    "settle_status DESC NULLS LAST, use_collection DESC NULLS LAST, goods_type DESC NULLS LAST, "
    "ship_state DESC NULLS LAST, price DESC NULLS LAST, product_id DESC NULLS LAST, "
    "created_at DESC NULLS LAST, app_id DESC NULLS LAST, user_id DESC NULLS LAST, "
    "updated_at DESC NULLS LAST"
)
CURRENT_ORDERS_SQL = f"""(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_ORDER}) AS rn
   FROM shop_orders) WHERE rn = 1)"""

CONFORM_SHOP_ORDERS_SQL = f"""
SELECT order_id, app_id, user_id, product_id, try_cast(trim(price) AS DECIMAL(38,6)) AS price,
       order_state, settle_status, use_collection, goods_type, ship_state,
       make_timestamp({_ms('created_at')} * 1000) AS created_at,
       make_timestamp({_ms('updated_at')} * 1000) AS updated_at, statdate
FROM shop_orders
"""

FILTER_PAID_ORDERS_SQL = f"SELECT * FROM shop_orders WHERE {PAID_RULE_SQL}"

ORDER_VERSIONS_LATEST_SQL = f"SELECT * FROM {CURRENT_ORDERS_SQL} c"

PAID_ORDER_TOTALS_SQL = f"""
SELECT app_id, user_id, count(*) AS paid_orders,
       sum(try_cast(trim(price) AS DECIMAL(38,6)))::DECIMAL(38,6) AS paid_amount,
       make_timestamp(min({_ms('created_at')}) * 1000) AS first_paid_at,
       make_timestamp(max({_ms('created_at')}) * 1000) AS last_paid_at
FROM {CURRENT_ORDERS_SQL} c WHERE {PAID_RULE_SQL} GROUP BY app_id, user_id
"""

RFM_PROFILE_SQL = f"""
SELECT app_id, user_id,
       date_diff('day', make_timestamp(max(ms) * 1000)::DATE, DATE '2020-01-01')::INT AS recency_days,
       count(*) AS frequency,
       coalesce(sum(try_cast(trim(price) AS DECIMAL(38,6))), 0)::DECIMAL(38,6) AS monetary
FROM (SELECT *, {_ms('created_at')} AS ms FROM {CURRENT_ORDERS_SQL} c WHERE {PAID_RULE_SQL}) p
WHERE ms IS NOT NULL GROUP BY app_id, user_id
"""

TENANT_DAILY_REVENUE_SQL = f"""
SELECT app_id, make_timestamp(ms * 1000)::DATE AS day, count(*) AS paid_orders,
       count(DISTINCT user_id) AS buyers,
       coalesce(sum(try_cast(trim(price) AS DECIMAL(38,6))), 0)::DECIMAL(38,6) AS revenue
FROM (SELECT *, {_ms('created_at')} AS ms FROM {CURRENT_ORDERS_SQL} c WHERE {PAID_RULE_SQL}) p
WHERE ms IS NOT NULL GROUP BY app_id, day
"""

NEWLY_PAID_ORDERS_SQL = f"""
WITH r AS (SELECT *, {PAID_RULE_SQL} AS paid,
                  row_number() OVER (PARTITION BY order_id ORDER BY {_ORDER}) AS rn_last,
                  count(*) OVER (PARTITION BY order_id) AS n FROM shop_orders)
SELECT l.order_id, l.app_id, l.user_id, f.updated_at AS first_updated_at,
       l.updated_at AS paid_updated_at
FROM r l JOIN r f ON l.order_id = f.order_id AND f.rn_last = f.n
WHERE l.rn_last = 1 AND l.paid AND NOT f.paid
"""


VIEW_KEY = ["app_id", "user_id", "product_id"]


def credit_views(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Each paid current order with the buyer's last view of that product before it."""
    paid = paid_current_orders(orders).select("order_id", *VIEW_KEY, F.col("created_ms").alias("ms"))
    timed = views.select(*VIEW_KEY, epoch_ms("visited_at").alias("ms"), "client_type")
    return last_event_before(paid, timed, VIEW_KEY, "ms", ["client_type"]).select(
        "order_id",
        *VIEW_KEY,
        F.timestamp_millis("last.ms").alias("viewed_at"),
        F.col("last.client_type").alias("client_type"),
        ((F.col("ms") - F.col("last.ms")) / 1000).cast("bigint").alias("seconds_to_order"),
    )


def order_view_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each paid current order with the buyer's last view of that product before it.

    Orders without such a view, or without a valid creation time, keep nulls.
    """
    return credit_views(read_export(spark, root, "shop_orders"), read_export(spark, root, "product_views"))


ORDER_VIEW_ATTRIBUTION_SQL = f"""
WITH o AS (SELECT order_id, app_id, user_id, product_id, {_ms('created_at')} AS ms FROM {CURRENT_ORDERS_SQL} c WHERE {PAID_RULE_SQL}),
v AS (SELECT app_id, user_id, product_id, {_ms('visited_at')} AS ms, max(client_type) AS client_type
      FROM product_views GROUP BY ALL),
m AS (SELECT o.order_id, max(v.ms) AS seen FROM o JOIN v ON o.app_id = v.app_id AND o.user_id = v.user_id
      AND o.product_id = v.product_id AND v.ms <= o.ms GROUP BY ALL)
SELECT o.order_id, o.app_id, o.user_id, o.product_id, make_timestamp(m.seen * 1000) AS viewed_at, v.client_type,
       (o.ms - m.seen) // 1000 AS seconds_to_order
FROM o LEFT JOIN m ON o.order_id = m.order_id
LEFT JOIN v ON o.app_id = v.app_id AND o.user_id = v.user_id AND o.product_id = v.product_id AND v.ms = m.seen
"""
