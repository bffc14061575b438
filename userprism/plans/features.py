"""The nine per-user feature tables, in full and incremental form.

Each feature reduces one activity export to one row per user key (``app_id``,
``user_id``; a null part is a value of its own) with ``id`` and the feature columns:

==================  ==================  ===============================================
feature             export              columns
==================  ==================  ===============================================
membership          member_purchases    svip_expire_at
order_profile       shop_orders         latest_ordered_at, latest_days_ordered_at,
                                        ordered_products, pay_amount,
                                        transaction_number, latest_days_paid_at,
                                        latest_paid_at, bought_products
visit_activity      page_visits         latest_days_visited_at, latest_visited_at
visited_products    product_views       visited_products
favorites           favorites           favorites_products
checkins            checkins            clock_records
exams               exam_entries        examination_records
exercises           exercise_answers    exercise_id (a record list, named as published)
communities         community_members   community_records
==================  ==================  ===============================================

A feature is a ``Feature``: a projection of its export to typed, prefixed columns and
a list of aggregates. A single feature is one ``groupBy().agg()`` (one shuffle, with
partial aggregation). The wide profile unions the nine projections with a source tag
and computes every feature in the same grouped pass, so it needs one shuffle and no
joins, and null key parts still match each other.

Incremental forms apply a change filter first and publish only the selected rows'
users; nothing is merged into an earlier snapshot (see ``plans.refresh`` for merges).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userprism.functions.orders import is_paid, numeric_price
from userprism.functions.records import item_record, purchase_record, user_key
from userprism.functions.times import epoch_ms
from userprism.operators import aggregates as A
from userprism.operators.filters import (
    Cutoff,
    filter_changed_since,
    filter_occurred_since,
    filter_recent_days,
)
from userprism.sinks.tables import overwrite_table
from userprism.session import scratch_path
from userprism.sources.exports import read_export

KEY = ("app_id", "user_id")


@dataclass(frozen=True)
class Feature:
    """One per-user feature table: its export, projection and aggregates.

    ``aggregated`` names the aggregates where they aren't the outputs themselves, and
    ``finish`` then gives the outputs that are computed from them.
    """

    name: str
    source: str
    outputs: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame]
    aggregates: Callable[[Column | None], list[Column]]
    aggregated: tuple[str, ...] = ()
    finish: Callable[[], dict[str, Column]] = dict

    def output_columns(self) -> list[Column]:
        finished = self.finish()
        return [finished.get(c, F.col(c)).alias(c) for c in self.outputs]


# -- membership -------------------------------------------------------------------

def _membership_prepare(df: DataFrame) -> DataFrame:
    return df.select(
        "app_id",
        "user_id",
        F.coalesce(epoch_ms("updated_at"), F.lit(0).cast("bigint")).alias("m_rank"),
        F.col("expire_at").alias("m_expire"),
    )


def _membership_aggs(mask: Column | None) -> list[Column]:
    return [A.latest_value(F.col("m_rank"), F.col("m_expire"), mask).alias("svip_expire_at")]


MEMBERSHIP = Feature(
    "membership", "member_purchases", ("svip_expire_at",), _membership_prepare, _membership_aggs
)


# -- order profile ----------------------------------------------------------------

def _orders_prepare(df: DataFrame) -> DataFrame:
    typed = df.select(
        "app_id",
        "user_id",
        epoch_ms("created_at").alias("o_tv"),
        numeric_price("price").alias("o_price"),
        is_paid().alias("o_paid"),
        F.col("product_id").alias("o_pid"),
        F.col("order_id").alias("o_oid"),
    )
    return typed.select(
        "*",
        F.coalesce("o_tv", F.lit(0).cast("bigint")).alias("o_t0"),
        F.coalesce(F.when(F.col("o_price") < 0, F.ceil("o_price")).otherwise(F.floor("o_price")), F.lit(0)).cast("decimal(38,0)").alias("o_ptrunc"),
    )


def _orders_aggs(mask: Column | None) -> list[Column]:
    tv, price = F.col("o_tv"), F.col("o_price")
    order = F.struct(
        F.col("o_t0").alias("tm"), F.col("o_oid").alias("oid"), F.col("o_pid").alias("pid"),
        F.col("o_ptrunc").alias("price"), F.col("o_paid").alias("paid"),
    )
    return [
        A.latest_time_text(tv, mask).alias("latest_ordered_at"),
        A.total_amount(price, mask).alias("pay_amount"),
        A.priced_count(price, mask).alias("transaction_number"),
        A.latest_epoch_ms(tv, mask).alias("latest_paid_at"),
        A.sorted_rows(order, mask).alias("o_orders"),
    ]


def _orders_finish() -> dict[str, Column]:
    """The four order lists, all from the one list that was shuffled."""
    orders = F.col("o_orders")
    paid = F.filter(orders, lambda o: o["paid"])
    items = F.sort_array(F.transform(orders, lambda o: F.struct(o["tm"].alias("tm"), o["pid"].alias("pid"))))
    return {
        "latest_days_ordered_at": F.transform(orders, lambda o: o["tm"]),
        "ordered_products": F.transform(items, lambda o: item_record(o["tm"], o["pid"])),
        "latest_days_paid_at": F.transform(paid, lambda o: o["tm"].cast("string")),
        "bought_products": F.transform(paid, lambda o: purchase_record(o["price"], o["tm"], o["pid"], o["oid"])),
    }


ORDER_PROFILE_COLUMNS = (
    "latest_ordered_at",
    "latest_days_ordered_at",
    "ordered_products",
    "pay_amount",
    "transaction_number",
    "latest_days_paid_at",
    "latest_paid_at",
    "bought_products",
)

ORDER_PROFILE = Feature(
    "order_profile", "shop_orders", ORDER_PROFILE_COLUMNS, _orders_prepare, _orders_aggs,
    ("latest_ordered_at", "pay_amount", "transaction_number", "latest_paid_at", "o_orders"), _orders_finish,
)


# -- visit activity ---------------------------------------------------------------

def _visits_prepare(df: DataFrame) -> DataFrame:
    typed = df.select("app_id", "user_id", epoch_ms("visited_at").alias("v_tv"))
    return typed.select("*", F.coalesce("v_tv", F.lit(0).cast("bigint")).alias("v_t0"))


def _visits_aggs(mask: Column | None) -> list[Column]:
    return [
        A.event_times(F.col("v_t0"), mask).alias("latest_days_visited_at"),
        A.latest_epoch_ms(F.col("v_tv"), mask).alias("latest_visited_at"),
    ]


VISIT_ACTIVITY = Feature(
    "visit_activity",
    "page_visits",
    ("latest_days_visited_at", "latest_visited_at"),
    _visits_prepare,
    _visits_aggs,
)


# -- item histories ---------------------------------------------------------------

def _history_feature(
    name: str, source: str, output: str, time_col: str, item_col: str, user_col: str = "user_id"
) -> Feature:
    t, i = f"{name}_t0", f"{name}_item"

    def prepare(df: DataFrame) -> DataFrame:
        return df.select(
            "app_id",
            F.col(user_col).alias("user_id"),
            F.coalesce(epoch_ms(time_col), F.lit(0).cast("bigint")).alias(t),
            F.col(item_col).alias(i),
        )

    def aggs(mask: Column | None) -> list[Column]:
        return [A.item_history(F.col(t), F.col(i), mask).alias(output)]

    return Feature(name, source, (output,), prepare, aggs)


VISITED_PRODUCTS = _history_feature(
    "visited_products", "product_views", "visited_products", "visited_at", "product_id"
)
FAVORITES = _history_feature(
    "favorites", "favorites", "favorites_products", "created_at", "content_id"
)
CHECKINS = _history_feature("checkins", "checkins", "clock_records", "created_at", "activity_id")
EXAMS = _history_feature("exams", "exam_entries", "examination_records", "created_at", "exam_id")
EXERCISES = _history_feature(
    "exercises", "exercise_answers", "exercise_id", "created_at", "exercise_id", "answer_user_id"
)
COMMUNITIES = _history_feature(
    "communities", "community_members", "community_records", "created_at", "community_id"
)

FEATURES: tuple[Feature, ...] = (
    MEMBERSHIP,
    ORDER_PROFILE,
    VISIT_ACTIVITY,
    VISITED_PRODUCTS,
    FAVORITES,
    CHECKINS,
    EXAMS,
    EXERCISES,
    COMMUNITIES,
)
FEATURES_BY_NAME = {f.name: f for f in FEATURES}


def aggregate_feature(prepared: DataFrame, feature: Feature) -> DataFrame:
    """One feature table from rows already projected by ``feature.prepare``."""
    grouped = prepared.groupBy(*KEY).agg(*feature.aggregates(None))
    return grouped.select(*KEY, user_key().alias("id"), *feature.output_columns())


def compute_feature(raw: DataFrame, feature: Feature) -> DataFrame:
    """One feature table from its (possibly pre-filtered) export."""
    return aggregate_feature(feature.prepare(raw), feature)


def wide_profile(sources: dict[str, DataFrame], features: tuple[Feature, ...] = FEATURES) -> DataFrame:
    """Every feature for every user key present in any of them, in one grouped pass.

    Columns of a feature whose export has no row for the key are null (lists too).
    """
    parts = [f.prepare(sources[f.source]).withColumn("src", F.lit(f.name)) for f in features]
    tagged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    aggs: list[Column] = []
    outputs: list[Column] = []
    for f in features:
        mask = F.col("src") == F.lit(f.name)
        present = F.max(mask)
        for agg, name in zip(f.aggregates(mask), f.aggregated or f.outputs):
            aggs.append(F.when(present, agg).alias(name))
        outputs += f.output_columns()
    grouped = tagged.groupBy(*KEY).agg(*aggs)
    return grouped.select(*KEY, user_key().alias("id"), *outputs)


# -- user attributes --------------------------------------------------------------

USER_ATTRIBUTE_COLUMNS = (
    "app_id", "user_id", "phone", "collection_phone", "nick_name", "real_name",
    "user_created_at", "user_from", "user_identity", "wx_id", "gender", "age",
    "birth_year", "birth_month", "birth_day", "country", "province", "city", "wx_email",
    "industry", "company", "job",
)


def user_attributes(users: DataFrame, *also: str) -> DataFrame:
    """User records in the published attribute shape: renamed text columns copied
    unchanged, plus year, month and day of ``birth`` when it is a real date.
    Columns named in ``also`` are kept beside them."""
    birth = F.try_to_date(F.col("birth"), "yyyy-MM-dd")
    return users.select(
        "app_id",
        "user_id",
        "phone",
        F.col("phone_bak").alias("collection_phone"),
        F.col("wx_nickname").alias("nick_name"),
        F.col("wx_name").alias("real_name"),
        F.col("created_at").alias("user_created_at"),
        F.col("extraInt").alias("user_from"),
        F.col("is_seal").alias("user_identity"),
        F.col("wx_account").alias("wx_id"),
        F.col("wx_gender").alias("gender"),
        "age",
        F.year(birth).alias("birth_year"),
        F.month(birth).alias("birth_month"),
        F.dayofmonth(birth).alias("birth_day"),
        F.col("wx_country").alias("country"),
        F.col("wx_province").alias("province"),
        F.col("wx_city").alias("city"),
        "wx_email",
        "industry",
        "company",
        "job",
        *also,
    )


# -- jobs over a dataset folder ---------------------------------------------------

DEFAULT_SINCE = "2019-12-01 00:00:00"
DEFAULT_AS_OF = _dt.date(2019, 12, 31)


def _publish(spark: SparkSession, df: DataFrame, name: str, target: str | None) -> DataFrame:
    """Replace the published table whole and return what it now holds."""
    return overwrite_table(spark, df, target or scratch_path(spark, name))


def _full(spark: SparkSession, root: str, feature: Feature, target: str | None) -> DataFrame:
    df = compute_feature(read_export(spark, root, feature.source), feature)
    return _publish(spark, df, feature.name, target)


def membership_full(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per user key, the expiry text of the most recently updated purchase row;
    replaces the membership feature table."""
    return _full(spark, root, MEMBERSHIP, target)


def order_profile_full(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per user key, order history and spending profile; replaces the order profile table."""
    return _full(spark, root, ORDER_PROFILE, target)


def visit_activity_full(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per user key, every visit time and the latest one; replaces the visit table."""
    return _full(spark, root, VISIT_ACTIVITY, target)


def visited_products_full(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per user key, a time-ordered record of every product page view."""
    return _full(spark, root, VISITED_PRODUCTS, target)


def favorites_full(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per user key, a record of every favourite row, whatever its state."""
    return _full(spark, root, FAVORITES, target)


def checkins_full(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per user key, a record of every activity check-in."""
    return _full(spark, root, CHECKINS, target)


def exams_full(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per user key, a record of every exam participation."""
    return _full(spark, root, EXAMS, target)


def exercises_full(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per answering user key, a record of every exercise answer."""
    return _full(spark, root, EXERCISES, target)


def communities_full(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Per user key, a record of every community membership."""
    return _full(spark, root, COMMUNITIES, target)


def user_attributes_full(spark: SparkSession, root: str) -> DataFrame:
    """Every user record in the published attribute shape."""
    return user_attributes(read_export(spark, root, "app_users"))


def _changed(spark: SparkSession, root: str, feature: Feature, since: Cutoff) -> DataFrame:
    raw = read_export(spark, root, feature.source)
    return compute_feature(filter_changed_since(raw, since), feature)


def membership_incremental(spark: SparkSession, root: str, since: Cutoff = DEFAULT_SINCE) -> DataFrame:
    """Membership expiry over purchase rows created or updated after ``since``."""
    return _changed(spark, root, MEMBERSHIP, since)


def order_profile_recent(
    spark: SparkSession, root: str, as_of: _dt.date | str = DEFAULT_AS_OF, days: int = 180
) -> DataFrame:
    """Order profile over orders created in the ``days`` calendar days ending ``as_of``."""
    raw = filter_recent_days(read_export(spark, root, "shop_orders"), "created_at", as_of, days)
    return compute_feature(raw, ORDER_PROFILE)


def visit_activity_incremental(spark: SparkSession, root: str, since: Cutoff = DEFAULT_SINCE) -> DataFrame:
    """Visit times and latest visit over visits strictly after ``since``."""
    raw = filter_occurred_since(read_export(spark, root, "page_visits"), "visited_at", since)
    return compute_feature(raw, VISIT_ACTIVITY)


def visited_products_incremental(spark: SparkSession, root: str, since: Cutoff = DEFAULT_SINCE) -> DataFrame:
    """Product view records over views strictly after ``since``."""
    raw = filter_occurred_since(read_export(spark, root, "product_views"), "visited_at", since)
    return compute_feature(raw, VISITED_PRODUCTS)


def favorites_incremental(spark: SparkSession, root: str, since: Cutoff = DEFAULT_SINCE) -> DataFrame:
    """Favourite records over rows created or updated after ``since``."""
    return _changed(spark, root, FAVORITES, since)


def checkins_incremental(spark: SparkSession, root: str, since: Cutoff = DEFAULT_SINCE) -> DataFrame:
    """Check-in records over rows created or updated after ``since``."""
    return _changed(spark, root, CHECKINS, since)


def exams_incremental(spark: SparkSession, root: str, since: Cutoff = DEFAULT_SINCE) -> DataFrame:
    """Exam participation records over entries created or updated after ``since``."""
    return _changed(spark, root, EXAMS, since)


def exercises_incremental(spark: SparkSession, root: str, since: Cutoff = DEFAULT_SINCE) -> DataFrame:
    """Exercise answer records over answers created or updated after ``since``."""
    return _changed(spark, root, EXERCISES, since)


def communities_incremental(spark: SparkSession, root: str, since: Cutoff = DEFAULT_SINCE) -> DataFrame:
    """Community membership records over rows created or updated after ``since``."""
    return _changed(spark, root, COMMUNITIES, since)


def user_attributes_incremental(spark: SparkSession, root: str, since: Cutoff = DEFAULT_SINCE) -> DataFrame:
    """Attribute rows of user records created or updated after ``since``."""
    return user_attributes(filter_changed_since(read_export(spark, root, "app_users"), since))


def read_feature_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine activity exports the features read, by export name."""
    return {f.source: read_export(spark, root, f.source) for f in FEATURES}


def wide_user_profile(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One wide row per user key with all nine features; replaces the wide table."""
    df = wide_profile(read_feature_sources(spark, root))
    return _publish(spark, df, "wide_user_profile", target)


# -- expected results as DuckDB SQL, used by the tests ----------------------------------------------
# Each constant states what one job returns, over views named like the exports.

def _ms(expr: str) -> str:
    from userprism.functions.times import duckdb_epoch_ms

    return duckdb_epoch_ms(expr)


def _item_json(tm: str, item: str) -> str:
    return f"""'{{"tm":"' || {tm} || '"' || coalesce(',"pid":"' || {item} || '"', '') || '}}'"""


MEMBERSHIP_FULL_SQL = f"""
SELECT app_id, user_id, concat_ws('|', app_id, user_id) AS id,
       first(expire_at ORDER BY coalesce({_ms('updated_at')}, 0) DESC,
             expire_at DESC NULLS LAST) AS svip_expire_at
FROM member_purchases GROUP BY app_id, user_id
"""


def _order_profile_sql(where: str = "TRUE") -> str:
    paid = (
        "(coalesce(order_state,0)=1 AND (coalesce(settle_status,0)=2 OR "
        "(coalesce(use_collection,0)=0 AND (coalesce(goods_type,0)<>1 OR coalesce(ship_state,0)<=0))))"
    )
    rec = (
        """'{"price":"' || pt || '","tm":"' || t0 || '"' || coalesce(',"pid":"' || product_id || '"', '')"""
        """ || coalesce(',"oid":"' || order_id || '"', '') || '}'"""
    )
    return f"""
WITH o AS (
  SELECT app_id, user_id, order_id, product_id, tv, coalesce(tv, 0) AS t0, p,
         coalesce(trunc(p)::BIGINT, 0) AS pt, paid
  FROM (SELECT *, {_ms('created_at')} AS tv, try_cast(trim(price) AS DECIMAL(38,6)) AS p,
               {paid} AS paid FROM shop_orders) s
  WHERE {where})
SELECT app_id, user_id, concat_ws('|', app_id, user_id) AS id,
  strftime(make_timestamp(max(tv) * 1000), '%Y-%m-%d %H:%M:%S') AS latest_ordered_at,
  list(t0 ORDER BY t0) AS latest_days_ordered_at,
  list({_item_json('t0', 'product_id')} ORDER BY t0, product_id NULLS FIRST) AS ordered_products,
  sum(p)::DOUBLE AS pay_amount,
  count(p) AS transaction_number,
  coalesce(list(t0::VARCHAR ORDER BY t0) FILTER (WHERE paid), []) AS latest_days_paid_at,
  max(tv) AS latest_paid_at,
  coalesce(list({rec} ORDER BY t0, order_id NULLS FIRST, product_id NULLS FIRST, pt)
           FILTER (WHERE paid), []) AS bought_products
FROM o GROUP BY app_id, user_id
"""


ORDER_PROFILE_FULL_SQL = _order_profile_sql()

ORDER_PROFILE_RECENT_SQL = _order_profile_sql(
    "tv IS NOT NULL AND date_diff('day', make_timestamp(tv * 1000)::DATE, DATE '2019-12-31') BETWEEN 0 AND 179"
)


def _visit_activity_sql(where: str = "TRUE") -> str:
    return f"""
WITH v AS (SELECT app_id, user_id, {_ms('visited_at')} AS tv FROM page_visits)
SELECT app_id, user_id, concat_ws('|', app_id, user_id) AS id,
       list(coalesce(tv, 0) ORDER BY coalesce(tv, 0)) AS latest_days_visited_at,
       max(tv) AS latest_visited_at
FROM v WHERE {where} GROUP BY app_id, user_id
"""


VISIT_ACTIVITY_FULL_SQL = _visit_activity_sql()
VISIT_ACTIVITY_INCREMENTAL_SQL = _visit_activity_sql("tv > 1575158400000")


def _history_sql(table: str, user: str, time_col: str, item: str, out: str, where: str = "TRUE") -> str:
    return f"""
WITH h AS (SELECT app_id, {user} AS user_id, coalesce({_ms(time_col)}, 0) AS t0, {item} AS item,
                  {_ms('updated_at') if time_col == 'created_at' else 'NULL'} AS uv,
                  {_ms(time_col)} AS cv
           FROM {table})
SELECT app_id, user_id, concat_ws('|', app_id, user_id) AS id,
       list({_item_json('t0', 'item')} ORDER BY t0, item NULLS FIRST) AS {out}
FROM h WHERE {where} GROUP BY app_id, user_id
"""


_CHANGED = "(coalesce(uv > 1575158400000, false) OR coalesce(cv > 1575158400000, false))"

VISITED_PRODUCTS_FULL_SQL = _history_sql("product_views", "user_id", "visited_at", "product_id", "visited_products")
VISITED_PRODUCTS_INCREMENTAL_SQL = _history_sql(
    "product_views", "user_id", "visited_at", "product_id", "visited_products", "cv > 1575158400000"
)
FAVORITES_FULL_SQL = _history_sql("favorites", "user_id", "created_at", "content_id", "favorites_products")
FAVORITES_INCREMENTAL_SQL = _history_sql(
    "favorites", "user_id", "created_at", "content_id", "favorites_products", _CHANGED
)
CHECKINS_FULL_SQL = _history_sql("checkins", "user_id", "created_at", "activity_id", "clock_records")
CHECKINS_INCREMENTAL_SQL = _history_sql(
    "checkins", "user_id", "created_at", "activity_id", "clock_records", _CHANGED
)
EXAMS_FULL_SQL = _history_sql("exam_entries", "user_id", "created_at", "exam_id", "examination_records")
EXAMS_INCREMENTAL_SQL = _history_sql(
    "exam_entries", "user_id", "created_at", "exam_id", "examination_records", _CHANGED
)
EXERCISES_FULL_SQL = _history_sql(
    "exercise_answers", "answer_user_id", "created_at", "exercise_id", "exercise_id"
)
EXERCISES_INCREMENTAL_SQL = _history_sql(
    "exercise_answers", "answer_user_id", "created_at", "exercise_id", "exercise_id", _CHANGED
)
COMMUNITIES_FULL_SQL = _history_sql(
    "community_members", "user_id", "created_at", "community_id", "community_records"
)
COMMUNITIES_INCREMENTAL_SQL = _history_sql(
    "community_members", "user_id", "created_at", "community_id", "community_records", _CHANGED
)

MEMBERSHIP_INCREMENTAL_SQL = f"""
SELECT app_id, user_id, concat_ws('|', app_id, user_id) AS id,
       first(expire_at ORDER BY coalesce({_ms('updated_at')}, 0) DESC,
             expire_at DESC NULLS LAST) AS svip_expire_at
FROM member_purchases
WHERE coalesce({_ms('updated_at')} > 1575158400000, false)
   OR coalesce({_ms('created_at')} > 1575158400000, false)
GROUP BY app_id, user_id
"""


def _user_attributes_sql(where: str = "TRUE") -> str:
    birth = "try_strptime(birth, '%Y-%m-%d')"
    return f"""
SELECT app_id, user_id, phone, phone_bak AS collection_phone, wx_nickname AS nick_name,
       wx_name AS real_name, created_at AS user_created_at, extraInt AS user_from,
       is_seal AS user_identity, wx_account AS wx_id, wx_gender AS gender, age,
       year({birth})::INT AS birth_year, month({birth})::INT AS birth_month,
       day({birth})::INT AS birth_day, wx_country AS country, wx_province AS province,
       wx_city AS city, wx_email, industry, company, job
FROM app_users WHERE {where}
"""


USER_ATTRIBUTES_FULL_SQL = _user_attributes_sql()
USER_ATTRIBUTES_INCREMENTAL_SQL = _user_attributes_sql(
    f"coalesce({_ms('updated_at')} > 1575158400000, false) OR coalesce({_ms('created_at')} > 1575158400000, false)"
)


def _wide_sql() -> str:
    parts = {
        "m": (MEMBERSHIP_FULL_SQL, ["svip_expire_at"]),
        "o": (ORDER_PROFILE_FULL_SQL, list(ORDER_PROFILE_COLUMNS)),
        "v": (VISIT_ACTIVITY_FULL_SQL, ["latest_days_visited_at", "latest_visited_at"]),
        "vp": (VISITED_PRODUCTS_FULL_SQL, ["visited_products"]),
        "f": (FAVORITES_FULL_SQL, ["favorites_products"]),
        "c": (CHECKINS_FULL_SQL, ["clock_records"]),
        "e": (EXAMS_FULL_SQL, ["examination_records"]),
        "x": (EXERCISES_FULL_SQL, ["exercise_id"]),
        "cm": (COMMUNITIES_FULL_SQL, ["community_records"]),
    }
    keys = " UNION ".join(f"SELECT app_id, user_id FROM ({sql}) {a}" for a, (sql, _) in parts.items())
    cols = ", ".join(f"{a}.{c}" for a, (_, cs) in parts.items() for c in cs)
    joins = "\n".join(
        f"LEFT JOIN ({sql}) {a} ON k.app_id IS NOT DISTINCT FROM {a}.app_id "
        f"AND k.user_id IS NOT DISTINCT FROM {a}.user_id"
        for a, (sql, _) in parts.items()
    )
    return f"SELECT k.app_id, k.user_id, concat_ws('|', k.app_id, k.user_id) AS id, {cols}\nFROM ({keys}) k\n{joins}"


WIDE_USER_PROFILE_SQL = _wide_sql()
