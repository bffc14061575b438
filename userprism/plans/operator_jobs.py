"""Each building-block operator applied to a real export.

These jobs run one operator over a whole export so it can be checked and timed on
its own at any scale: the time conversions, change filters, key and record builders,
and every per-user aggregate behind the feature tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userprism.functions.orders import is_paid, numeric_price
from userprism.functions.times import duckdb_epoch_ms as _ms
from userprism.functions.times import epoch_ms
from userprism.operators import aggregates as A
from userprism.operators import filters as P
from userprism.operators import tables as T
from userprism.sources.exports import read_export

KEY = ("app_id", "user_id")
SINCE = "2019-12-01 00:00:00"
AS_OF = _dt.date(2019, 12, 31)


def _t0(c: str):
    return F.coalesce(epoch_ms(c), F.lit(0).cast("bigint"))


def order_times_epoch_ms(spark: SparkSession, root: str) -> DataFrame:
    """Orders with creation and update times as epoch ms (0 when invalid)."""
    return T.times_to_epoch_ms(read_export(spark, root, "shop_orders"), ["created_at", "updated_at"])


def order_times_epoch_ms_or_null(spark: SparkSession, root: str) -> DataFrame:
    """Orders with creation and update times as epoch ms (null when invalid)."""
    return T.times_to_epoch_ms_or_null(read_export(spark, root, "shop_orders"), ["created_at", "updated_at"])


def visits_with_user_key(spark: SparkSession, root: str) -> DataFrame:
    """Visit rows with their published user key ``id``."""
    return T.with_user_key(read_export(spark, root, "page_visits"))


def users_with_birth_parts(spark: SparkSession, root: str) -> DataFrame:
    """User records with year, month and day of birth."""
    return T.with_birth_date_parts(read_export(spark, root, "app_users"))


def views_with_records(spark: SparkSession, root: str) -> DataFrame:
    """Product views with their ``{"tm","pid"}`` JSON record."""
    return T.with_item_record(read_export(spark, root, "product_views"), "visited_at", "product_id")


def favorites_changed_since(spark: SparkSession, root: str, since: str = SINCE) -> DataFrame:
    """Favourite rows created or updated strictly after ``since``."""
    return P.filter_changed_since(read_export(spark, root, "favorites"), since)


def visits_since(spark: SparkSession, root: str, since: str = SINCE) -> DataFrame:
    """Visits strictly after ``since``."""
    return P.filter_occurred_since(read_export(spark, root, "page_visits"), "visited_at", since)


def orders_in_recent_days(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, days: int = 180) -> DataFrame:
    """Orders created on one of the ``days`` UTC dates ending ``as_of``."""
    return P.filter_recent_days(read_export(spark, root, "shop_orders"), "created_at", as_of, days)


def checkins_since_yesterday(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Check-ins created or updated since 00:00 UTC of the day before ``as_of``."""
    return P.filter_since_yesterday(read_export(spark, root, "checkins"), as_of)


def _per_user(df: DataFrame, *aggs) -> DataFrame:
    return df.groupBy(*KEY).agg(*aggs)


def latest_expiry_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Expiry text of each user key's most recently updated purchase row."""
    df = read_export(spark, root, "member_purchases")
    return _per_user(df, A.latest_value(_t0("updated_at"), F.col("expire_at")).alias("latest_expire_at"))


def visit_times_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Every visit time of each user key, ascending."""
    df = read_export(spark, root, "page_visits")
    return _per_user(df, A.event_times(_t0("visited_at")).alias("event_times"))


def favorite_history_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user key's favourite records, time-ordered."""
    df = read_export(spark, root, "favorites")
    return _per_user(df, A.item_history(_t0("created_at"), F.col("content_id")).alias("items"))


def paid_times_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Creation times of each user key's paid order rows, as digit text."""
    df = read_export(spark, root, "shop_orders")
    return _per_user(df, A.paid_times(is_paid(), _t0("created_at")).alias("paid_times"))


def bought_products_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Purchase records of each user key's paid order rows."""
    df = read_export(spark, root, "shop_orders")
    trunc = F.coalesce(numeric_price("price").try_cast("bigint"), F.lit(0).cast("bigint"))
    return _per_user(
        df,
        A.bought_products(is_paid(), _t0("created_at"), F.col("order_id"), F.col("product_id"), trunc).alias(
            "bought_products"
        ),
    )


def latest_order_time_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid order time of each user key as ``yyyy-MM-dd HH:mm:ss``."""
    df = read_export(spark, root, "shop_orders")
    return _per_user(df, A.latest_time_text(epoch_ms("created_at")).alias("latest_ordered_at"))


def latest_visit_ms_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid visit of each user key in epoch ms."""
    df = read_export(spark, root, "page_visits")
    return _per_user(df, A.latest_epoch_ms(epoch_ms("visited_at")).alias("latest_visited_at"))


def order_amount_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Sum of numeric order prices per user key, as double."""
    df = read_export(spark, root, "shop_orders")
    return _per_user(df, A.total_amount(numeric_price("price")).alias("pay_amount"))


def priced_orders_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Orders with a numeric price per user key."""
    df = read_export(spark, root, "shop_orders")
    return _per_user(df, A.priced_count(numeric_price("price")).alias("transaction_number"))


# -- expected results as DuckDB SQL, used by the tests ----------------------------------

_PAID = (
    "(coalesce(order_state,0)=1 AND (coalesce(settle_status,0)=2 OR "
    "(coalesce(use_collection,0)=0 AND (coalesce(goods_type,0)<>1 OR coalesce(ship_state,0)<=0))))"
)
_ORDER_COLS = "order_id, app_id, user_id, product_id, price, order_state, settle_status, use_collection, goods_type, ship_state"

ORDER_TIMES_EPOCH_MS_SQL = (
    f"SELECT {_ORDER_COLS}, coalesce({_ms('created_at')}, 0) AS created_at, "
    f"coalesce({_ms('updated_at')}, 0) AS updated_at, statdate FROM shop_orders"
)
ORDER_TIMES_EPOCH_MS_OR_NULL_SQL = (
    f"SELECT {_ORDER_COLS}, {_ms('created_at')} AS created_at, {_ms('updated_at')} AS updated_at, statdate FROM shop_orders"
)
VISITS_WITH_USER_KEY_SQL = "SELECT *, concat_ws('|', app_id, user_id) AS id FROM page_visits"
USERS_WITH_BIRTH_PARTS_SQL = (
    "SELECT *, year(try_strptime(birth, '%Y-%m-%d'))::INT AS birth_year, "
    "month(try_strptime(birth, '%Y-%m-%d'))::INT AS birth_month, "
    "day(try_strptime(birth, '%Y-%m-%d'))::INT AS birth_day FROM app_users"
)
VIEWS_WITH_RECORDS_SQL = (
    f"""SELECT *, '{{"tm":"' || coalesce({_ms('visited_at')}, 0) || '"' || coalesce(',"pid":"' || product_id || '"', '') || '}}' AS record FROM product_views"""
)
_CHANGED = "coalesce({u} > {c}, false) OR coalesce({cr} > {c}, false)"
FAVORITES_CHANGED_SINCE_SQL = "SELECT * FROM favorites WHERE " + _CHANGED.format(
    u=_ms("updated_at"), cr=_ms("created_at"), c=1575158400000
)
VISITS_SINCE_SQL = f"SELECT * FROM page_visits WHERE {_ms('visited_at')} > 1575158400000"
ORDERS_IN_RECENT_DAYS_SQL = (
    f"SELECT * FROM shop_orders WHERE {_ms('created_at')} >= 1562284800000 AND {_ms('created_at')} < 1577836800000"
)
CHECKINS_SINCE_YESTERDAY_SQL = "SELECT * FROM checkins WHERE " + _CHANGED.format(
    u=_ms("updated_at"), cr=_ms("created_at"), c=1577664000000
)
LATEST_EXPIRY_PER_USER_SQL = f"""
SELECT app_id, user_id, first(expire_at ORDER BY coalesce({_ms('updated_at')}, 0) DESC, expire_at DESC NULLS LAST) AS latest_expire_at
FROM member_purchases GROUP BY ALL
"""
VISIT_TIMES_PER_USER_SQL = f"""
SELECT app_id, user_id, list(coalesce({_ms('visited_at')}, 0) ORDER BY coalesce({_ms('visited_at')}, 0)) AS event_times
FROM page_visits GROUP BY ALL
"""
FAVORITE_HISTORY_PER_USER_SQL = f"""
SELECT app_id, user_id, list('{{"tm":"' || t || '"' || coalesce(',"pid":"' || content_id || '"', '') || '}}'
                             ORDER BY t, content_id NULLS FIRST) AS items
FROM (SELECT *, coalesce({_ms('created_at')}, 0) AS t FROM favorites) GROUP BY ALL
"""
PAID_TIMES_PER_USER_SQL = f"""
SELECT app_id, user_id, coalesce(list(t::VARCHAR ORDER BY t) FILTER (WHERE {_PAID}), []) AS paid_times
FROM (SELECT *, coalesce({_ms('created_at')}, 0) AS t FROM shop_orders) GROUP BY ALL
"""
BOUGHT_PRODUCTS_PER_USER_SQL = f"""
SELECT app_id, user_id,
       coalesce(list('{{"price":"' || pt || '","tm":"' || t || '"' || coalesce(',"pid":"' || product_id || '"', '')
                     || coalesce(',"oid":"' || order_id || '"', '') || '}}'
                     ORDER BY t, order_id NULLS FIRST, product_id NULLS FIRST, pt) FILTER (WHERE {_PAID}), []) AS bought_products
FROM (SELECT *, coalesce({_ms('created_at')}, 0) AS t,
             coalesce(trunc(try_cast(trim(price) AS DECIMAL(38,6)))::BIGINT, 0) AS pt FROM shop_orders) GROUP BY ALL
"""
LATEST_ORDER_TIME_PER_USER_SQL = f"""
SELECT app_id, user_id, strftime(make_timestamp(max({_ms('created_at')}) * 1000), '%Y-%m-%d %H:%M:%S') AS latest_ordered_at
FROM shop_orders GROUP BY ALL
"""
LATEST_VISIT_MS_PER_USER_SQL = f"SELECT app_id, user_id, max({_ms('visited_at')}) AS latest_visited_at FROM page_visits GROUP BY ALL"
ORDER_AMOUNT_PER_USER_SQL = (
    "SELECT app_id, user_id, sum(try_cast(trim(price) AS DECIMAL(38,6)))::DOUBLE AS pay_amount FROM shop_orders GROUP BY ALL"
)
PRICED_ORDERS_PER_USER_SQL = (
    "SELECT app_id, user_id, count(try_cast(trim(price) AS DECIMAL(38,6))) AS transaction_number FROM shop_orders GROUP BY ALL"
)
