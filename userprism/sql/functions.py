"""SQL functions and views for analysts writing their own feature queries.

``register_feature_functions`` defines session-scoped SQL functions whose bodies are
built-in expressions, so Catalyst inlines them and they run inside generated code:

=====================  ===========================================================
function               meaning
=====================  ===========================================================
epoch_ms(t)            epoch ms of a valid time text, else NULL
epoch_ms_or_zero(t)    epoch ms of a valid time text, else 0
clean_sentinel(s)      exporter markers ``NULL`` / ``0000-00-00 00:00:00`` -> ''
is_paid(o, s, u, g, h) the paid rule over the five order codes (null reads as 0)
numeric_price(p)       decimal(38,6) of a decimal numeral, else NULL
item_record(tm, pid)   compact ``{"tm","pid"}`` JSON text
purchase_record(...)   compact ``{"price","tm","pid","oid"}`` JSON text
=====================  ===========================================================

Aggregates are Spark's own: the latest value is ``max_by(v, struct(rank, v))`` and a
sorted history is ``sort_array(collect_list(struct(tm, item)))``; both keep partial
aggregation, which a Python aggregate would lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from userprism.functions.times import TIME_PREFIX_PATTERN
from userprism.plans.features import MEMBERSHIP, compute_feature
from userprism.sources.exports import RAW_TABLES, read_export

_PATTERN_SQL = TIME_PREFIX_PATTERN.replace("\\", "\\\\")
_MOMENT = (
    f"try_to_timestamp(concat(regexp_extract(t, '{_PATTERN_SQL}', 1), ' +0000'), 'yyyy-M-d H:m:s Z')"
)

FEATURE_FUNCTIONS: dict[str, str] = {
    "epoch_ms": f"(t STRING) RETURNS BIGINT RETURN unix_millis({_MOMENT})",
    "epoch_ms_or_zero": f"(t STRING) RETURNS BIGINT RETURN coalesce(unix_millis({_MOMENT}), 0)",
    "clean_sentinel": (
        "(s STRING) RETURNS STRING RETURN "
        "CASE WHEN s IN ('NULL', '0000-00-00 00:00:00') THEN '' ELSE s END"
    ),
    "is_paid": (
        "(order_state INT, settle_status INT, use_collection INT, goods_type INT, ship_state INT) "
        "RETURNS BOOLEAN RETURN coalesce(order_state, 0) = 1 AND (coalesce(settle_status, 0) = 2 OR "
        "(coalesce(use_collection, 0) = 0 AND (coalesce(goods_type, 0) <> 1 OR coalesce(ship_state, 0) <= 0)))"
    ),
    "numeric_price": "(p STRING) RETURNS DECIMAL(38,6) RETURN try_cast(trim(p) AS DECIMAL(38,6))",
    "item_record": (
        "(tm BIGINT, pid STRING) RETURNS STRING RETURN "
        "to_json(named_struct('tm', CAST(tm AS STRING), 'pid', pid))"
    ),
    "purchase_record": (
        "(price BIGINT, tm BIGINT, pid STRING, oid STRING) RETURNS STRING RETURN "
        "to_json(named_struct('price', CAST(price AS STRING), 'tm', CAST(tm AS STRING), "
        "'pid', pid, 'oid', oid))"
    ),
}


def register_feature_functions(spark: SparkSession) -> list[str]:
    """Define the feature functions for this session; returns their names."""
    for name, body in FEATURE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(FEATURE_FUNCTIONS)


def register_views(
    spark: SparkSession,
    root: str,
    tables: tuple[str, ...] = RAW_TABLES,
    results: dict[str, DataFrame] | None = None,
    cache_results: bool = True,
) -> list[str]:
    """Expose exports (and computed results, cached when reused) as temporary views."""
    names = []
    for t in tables:
        read_export(spark, root, t).createOrReplaceTempView(t)
        names.append(t)
    for name, df in (results or {}).items():
        (df.cache() if cache_results else df).createOrReplaceTempView(name)
        names.append(name)
    return names


# A parameterised feature query over the views: per user key, the visits after a
# cutoff and the published membership expiry of the same key.
RECENT_VISITS_WITH_MEMBERSHIP_SQL = """
SELECT v.app_id, v.user_id, v.visits_since, v.latest_visit_ms, m.svip_expire_at
FROM (
  SELECT app_id, user_id, count(*) AS visits_since, max(epoch_ms(visited_at)) AS latest_visit_ms
  FROM page_visits
  WHERE epoch_ms(visited_at) > unix_millis(to_timestamp(:since))
  GROUP BY app_id, user_id
) v
LEFT JOIN membership m
  ON v.app_id <=> m.app_id AND v.user_id <=> m.user_id
"""


def sql_over_views(
    spark: SparkSession, root: str, since: str = "2019-12-01 00:00:00+00:00"
) -> DataFrame:
    """Run a parameterised feature query over exports and a cached membership result."""
    register_feature_functions(spark)
    members = compute_feature(read_export(spark, root, "member_purchases"), MEMBERSHIP)
    register_views(spark, root, ("page_visits",), {"membership": members}, cache_results=False)
    return spark.sql(RECENT_VISITS_WITH_MEMBERSHIP_SQL, args={"since": since})


# The visited-products feature written by an analyst with the feature functions.
# SQL functions cannot take lambda variables, so each record is built before it is
# collected; the list still sorts by time, then item.
VISITED_PRODUCTS_IN_SQL = """
SELECT app_id, user_id, concat_ws('|', app_id, user_id) AS id,
       transform(sort_array(collect_list(struct(epoch_ms_or_zero(visited_at) AS tm, product_id AS pid,
                                                item_record(epoch_ms_or_zero(visited_at), product_id) AS rec))),
                 r -> r.rec) AS visited_products
FROM product_views
GROUP BY app_id, user_id
"""


def sql_feature_functions(spark: SparkSession, root: str) -> DataFrame:
    """The visited-products feature written in SQL with the feature functions."""
    register_feature_functions(spark)
    register_views(spark, root, ("product_views",))
    return spark.sql(VISITED_PRODUCTS_IN_SQL)


# -- expected results as DuckDB SQL, used by the tests ----------------------------------

def _recent_visits_sql() -> str:
    from userprism.functions.times import duckdb_epoch_ms as _ms

    return f"""
WITH m AS (SELECT app_id, user_id,
                  first(expire_at ORDER BY coalesce({_ms('updated_at')}, 0) DESC, expire_at DESC NULLS LAST) AS svip_expire_at
           FROM member_purchases GROUP BY ALL),
v AS (SELECT app_id, user_id, count(*) AS visits_since, max(ms) AS latest_visit_ms
      FROM (SELECT *, {_ms('visited_at')} AS ms FROM page_visits) WHERE ms > 1575158400000 GROUP BY ALL)
SELECT v.app_id, v.user_id, v.visits_since, v.latest_visit_ms, m.svip_expire_at
FROM v LEFT JOIN m ON v.app_id IS NOT DISTINCT FROM m.app_id AND v.user_id IS NOT DISTINCT FROM m.user_id
"""


RECENT_VISITS_WITH_MEMBERSHIP_EXPECTED_SQL = _recent_visits_sql()
