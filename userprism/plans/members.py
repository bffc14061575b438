"""Membership and user-record jobs: expiry reports, current records, identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userprism.functions.text import clean_sentinel
from userprism.functions.times import duckdb_epoch_ms as _ms
from userprism.functions.times import MS_PER_DAY, epoch_ms, parse_cutoff_ms, utc_date
from userprism.operators import aggregates as A
from userprism.operators.graph import connected_components, star_edges
from userprism.operators.versions import latest_version
from userprism.plans.features import MEMBERSHIP, USER_ATTRIBUTE_COLUMNS, compute_feature, user_attributes
from userprism.sources.exports import EXPORT_SCHEMAS, read_export


def _zero():
    return F.lit(0).cast("bigint")


def most_frequent_statdate(df: DataFrame) -> str:
    """The load day with the most rows (smallest text on ties); one small aggregate."""
    row = (
        df.groupBy("statdate").count().orderBy(F.desc("count"), F.asc("statdate")).limit(1).collect()
    )
    if not row:
        raise ValueError("no rows to choose a statdate from")
    return row[0]["statdate"]


def active_members_by_tenant(
    spark: SparkSession, root: str, as_of: str = "2019-12-31 00:00:00"
) -> DataFrame:
    """Per tenant: member user keys and those whose published expiry is after ``as_of``."""
    members = compute_feature(read_export(spark, root, "member_purchases"), MEMBERSHIP)
    cut = F.lit(parse_cutoff_ms(as_of))
    return members.where(F.col("app_id").isNotNull()).groupBy("app_id").agg(
        F.count("*").alias("members"),
        F.count(F.when(epoch_ms("svip_expire_at") > cut, 1)).alias("active_members"),
    )


def membership_expiry_changes(
    spark: SparkSession, root: str, d1: str = "20191130", d2: str = "20191231"
) -> DataFrame:
    """User keys whose published expiry differs between load-day cutoffs d1 and d2.

    Both snapshots come from the same grouped pass, each aggregate masked to its rows.
    """
    raw = read_export(spark, root, "member_purchases").where(F.col("statdate") <= d2)
    typed = raw.select(
        "app_id",
        "user_id",
        F.coalesce(epoch_ms("updated_at"), _zero()).alias("m_rank"),
        F.col("expire_at").alias("m_expire"),
        (F.col("statdate") <= d1).alias("_old"),
    )
    snap = typed.groupBy("app_id", "user_id").agg(
        F.max("_old").alias("in_old"),
        A.latest_value(F.col("m_rank"), F.col("m_expire"), F.col("_old")).alias("old_expire_at"),
        A.latest_value(F.col("m_rank"), F.col("m_expire")).alias("new_expire_at"),
    )
    return snap.where(~F.col("in_old") | ~F.col("old_expire_at").eqNullSafe(F.col("new_expire_at"))).select(
        "app_id",
        "user_id",
        F.when(F.col("in_old"), F.col("old_expire_at")).alias("old_expire_at"),
        "new_expire_at",
        (~F.col("in_old")).alias("is_new"),
    )


def favorite_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every favourite record and whether it is still active."""
    fav = read_export(spark, root, "favorites")
    order = [F.coalesce(epoch_ms("updated_at"), _zero())] + [
        F.col(c) for c in ("statdate", "state", "content_id", "app_id", "user_id", "content_type",
                           "content", "type", "updated_at", "created_at")
    ]
    cur = latest_version(fav, ["id"], order)
    return cur.select(
        "id", "app_id", "user_id", "content_id", "state",
        F.coalesce(F.col("state") == 0, F.lit(False)).alias("active"),
    )


def _user_record_order() -> list:
    """Version order of a user record: update time (invalid as 0), load day, id, the rest."""
    rest = [c for c in EXPORT_SCHEMAS["app_users"].names
            if c not in ("id", "app_id", "user_id", "statdate")]
    return [F.coalesce(epoch_ms("updated_at"), _zero()), F.col("statdate"), F.col("id")] + [
        F.col(c) for c in rest
    ]


def user_attributes_latest(spark: SparkSession, root: str) -> DataFrame:
    """The most recently updated record per user key, in the published attribute shape."""
    users = read_export(spark, root, "app_users")
    return user_attributes(latest_version(users, ["app_id", "user_id"], _user_record_order()))


def user_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of each user key's attributes with the time it held.

    A record is in force from its update time. Of records with the same time the current
    version counts, and a record that changes no attribute continues the state before it.
    Join past events on ``valid_from <= t`` and ``valid_to`` null or later than ``t``.
    """
    users = read_export(spark, root, "app_users").withColumn("_from", F.coalesce(epoch_ms("updated_at"), _zero()))
    versions = user_attributes(
        latest_version(users, ["app_id", "user_id", "_from"], _user_record_order()), "_from"
    )
    by_time = Window.partitionBy("app_id", "user_id").orderBy("_from")
    state = F.struct(*USER_ATTRIBUTE_COLUMNS)
    starts = versions.withColumn("_before", F.lag(state).over(by_time)).where(~F.col("_before").eqNullSafe(state))
    until = F.lead("_from").over(by_time)
    return starts.select(
        *USER_ATTRIBUTE_COLUMNS,
        F.timestamp_millis("_from").alias("valid_from"),
        F.timestamp_millis(until).alias("valid_to"),
        until.isNull().alias("is_current"),
    )


def current_memberships(purchases: DataFrame) -> DataFrame:
    """The current version of every membership row."""
    order = [F.coalesce(epoch_ms("updated_at"), _zero())] + [
        F.col(c) for c in ("statdate", "expire_at", "created_at", "app_id", "user_id")
    ]
    return latest_version(purchases, ["id"], order)


def membership_renewals_monthly(
    spark: SparkSession, root: str, expired_before: str = "2019-12-01 00:00:00", grace_days: int = 30
) -> DataFrame:
    """Per tenant and month of expiry: memberships that ran out and how many were renewed.

    A membership is renewed when the same user has another one that expires later and was
    created at most ``grace_days`` days after the first one's expiry.
    """
    memberships = current_memberships(read_export(spark, root, "member_purchases"))
    # One row for each moment of expiry, so a user with very many memberships stays small.
    expiries = (
        memberships.select("app_id", "user_id", epoch_ms("expire_at").alias("ends"), epoch_ms("created_at").alias("made"))
        .where(F.col("ends").isNotNull())
        .groupBy("app_id", "user_id", "ends")
        .agg(F.count("*").alias("n"), F.min("made").alias("made"))
    )
    later = Window.partitionBy("app_id", "user_id").orderBy(F.desc("ends")).rowsBetween(Window.unboundedPreceding, -1)
    renewed = F.coalesce(F.min("made").over(later) <= F.col("ends") + grace_days * MS_PER_DAY, F.lit(False))
    months = (
        expiries.withColumn("renewed", renewed)
        .where(F.col("ends") < parse_cutoff_ms(expired_before))
        .groupBy("app_id", F.trunc(utc_date("ends"), "month").alias("month"))
        .agg(F.sum("n").alias("expired"), F.coalesce(F.sum(F.when(F.col("renewed"), F.col("n"))), _zero()).alias("renewed"))
    )
    return months.withColumn("renewal_rate", F.col("renewed") / F.col("expired"))


CLEANED_USER_COLUMNS = (
    "wx_nickname", "wx_name", "wx_country", "wx_province", "wx_city", "industry", "birth",
    "updated_at",
)


def clean_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """User records with the exporter's missing-value markers replaced by empty text."""
    users = read_export(spark, root, "app_users")
    return users.select("id", *[clean_sentinel(c).alias(c) for c in CLEANED_USER_COLUMNS])


def multi_tenant_users(spark: SparkSession, root: str) -> DataFrame:
    """User ids registered under two or more tenants, with those tenants."""
    users = read_export(spark, root, "app_users").where(
        F.col("user_id").isNotNull() & F.col("app_id").isNotNull()
    )
    per_user = users.groupBy("user_id").agg(F.sort_array(F.collect_set("app_id")).alias("tenants"))
    return per_user.where(F.size("tenants") >= 2).select(
        "user_id", F.size("tenants").cast("bigint").alias("tenant_count"), "tenants"
    )


def cross_tenant_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """User keys grouped into likely identities: keys sharing a phone or an account
    handle in any record are linked, transitively, across tenants."""
    users = read_export(spark, root, "app_users").where(
        F.col("app_id").isNotNull() & F.col("user_id").isNotNull()
    )
    node = F.struct("app_id", "user_id").alias("node")
    nodes = users.select(node).distinct()
    links = users.select(
        node,
        F.explode(
            F.array(
                F.when(F.col("phone") != "", F.struct(F.lit("phone").alias("k"), F.col("phone").alias("v"))),
                F.when(
                    F.col("wx_account") != "",
                    F.struct(F.lit("account").alias("k"), F.col("wx_account").alias("v")),
                ),
            )
        ).alias("value"),
    ).where(F.col("value").isNotNull()).distinct()
    labels = connected_components(nodes, star_edges(links, "node", "value"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node.app_id").alias("app_id"),
        F.col("node.user_id").alias("user_id"),
        F.col("label.app_id").alias("group_app_id"),
        F.col("label.user_id").alias("group_user_id"),
        "group_size",
    )


def preview_features(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A repeatable first page of the membership table: first ``n`` rows by id."""
    members = compute_feature(read_export(spark, root, "member_purchases"), MEMBERSHIP)
    return members.orderBy(
        F.asc_nulls_first("id"), F.asc_nulls_first("app_id"), F.asc_nulls_first("user_id")
    ).limit(n)


# -- expected results as DuckDB SQL, used by the tests ----------------------------------------------

_MEMBERSHIP = f"""(SELECT app_id, user_id, concat_ws('|', app_id, user_id) AS id,
       first(expire_at ORDER BY coalesce({_ms('updated_at')}, 0) DESC, expire_at DESC NULLS LAST) AS svip_expire_at
   FROM member_purchases @WHERE@ GROUP BY app_id, user_id)"""

ACTIVE_MEMBERS_BY_TENANT_SQL = f"""
SELECT app_id, count(*) AS members,
       count(*) FILTER (WHERE {_ms('svip_expire_at')} > 1577750400000) AS active_members
FROM {_MEMBERSHIP.replace('@WHERE@', '')} m WHERE app_id IS NOT NULL GROUP BY app_id
"""

MEMBERSHIP_EXPIRY_CHANGES_SQL = f"""
SELECT n.app_id, n.user_id, o.svip_expire_at AS old_expire_at, n.svip_expire_at AS new_expire_at,
       o.id IS NULL AS is_new
FROM {_MEMBERSHIP.replace('@WHERE@', "WHERE statdate <= '20191231'")} n
LEFT JOIN {_MEMBERSHIP.replace('@WHERE@', "WHERE statdate <= '20191130'")} o
  ON n.app_id IS NOT DISTINCT FROM o.app_id AND n.user_id IS NOT DISTINCT FROM o.user_id
WHERE o.id IS NULL OR n.svip_expire_at IS DISTINCT FROM o.svip_expire_at
"""

_FAV_ORDER = (
    f"coalesce({_ms('updated_at')}, 0) DESC, statdate DESC NULLS LAST, state DESC NULLS LAST, "
    "content_id DESC NULLS LAST, app_id DESC NULLS LAST, user_id DESC NULLS LAST"
)
FAVORITE_CURRENT_STATE_SQL = f"""
SELECT id, app_id, user_id, content_id, state, coalesce(state = 0, false) AS active
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_FAV_ORDER}) AS rn FROM favorites)
WHERE rn = 1
"""

CLEAN_SENTINELS_SQL = "SELECT id, " + ", ".join(
    f"CASE WHEN {c} IN ('NULL', '0000-00-00 00:00:00') THEN '' ELSE {c} END AS {c}"
    for c in CLEANED_USER_COLUMNS
) + " FROM app_users"

MULTI_TENANT_USERS_SQL = """
SELECT user_id, count(DISTINCT app_id) AS tenant_count, list(DISTINCT app_id ORDER BY app_id) AS tenants
FROM app_users WHERE user_id IS NOT NULL AND app_id IS NOT NULL GROUP BY user_id
HAVING count(DISTINCT app_id) >= 2
"""

PREVIEW_FEATURES_SQL = f"""
SELECT * FROM {_MEMBERSHIP.replace('@WHERE@', '')} m ORDER BY id NULLS FIRST, app_id NULLS FIRST, user_id NULLS FIRST
LIMIT 10
"""

_USER_REST = [c for c in EXPORT_SCHEMAS["app_users"].names if c not in ("id", "app_id", "user_id", "statdate")]
USER_ATTRIBUTES_LATEST_SQL = f"""
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, user_id ORDER BY
        coalesce({_ms('updated_at')}, 0) DESC, statdate DESC NULLS LAST, id DESC NULLS LAST,
        {', '.join(f'{c} DESC NULLS LAST' for c in _USER_REST)}) AS rn
    FROM app_users) WHERE rn = 1)
SELECT app_id, user_id, phone, phone_bak AS collection_phone, wx_nickname AS nick_name,
       wx_name AS real_name, created_at AS user_created_at, extraInt AS user_from,
       is_seal AS user_identity, wx_account AS wx_id, wx_gender AS gender, age,
       year(try_strptime(birth, '%Y-%m-%d'))::INT AS birth_year,
       month(try_strptime(birth, '%Y-%m-%d'))::INT AS birth_month,
       day(try_strptime(birth, '%Y-%m-%d'))::INT AS birth_day, wx_country AS country,
       wx_province AS province, wx_city AS city, wx_email, industry, company, job
FROM cur
"""

# Nodes linked through a shared phone or account (all pairs are fine at test sizes),
# closed transitively; each node takes the least node it reaches.
CROSS_TENANT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT {'a': app_id, 'u': user_id} AS n FROM app_users WHERE app_id IS NOT NULL AND user_id IS NOT NULL),
vals AS (
  SELECT DISTINCT {'a': app_id, 'u': user_id} AS n, 'p' AS k, phone AS v FROM app_users
  WHERE app_id IS NOT NULL AND user_id IS NOT NULL AND phone IS NOT NULL AND phone <> ''
  UNION
  SELECT DISTINCT {'a': app_id, 'u': user_id}, 'a', wx_account FROM app_users
  WHERE app_id IS NOT NULL AND user_id IS NOT NULL AND wx_account IS NOT NULL AND wx_account <> ''),
edges AS (SELECT DISTINCT x.n AS s, y.n AS d FROM vals x JOIN vals y ON x.k = y.k AND x.v = y.v AND x.n <> y.n),
reach(n, r) AS (SELECT n, n FROM nodes UNION SELECT e.d, reach.r FROM reach JOIN edges e ON reach.n = e.s),
lab AS (SELECT n, min(r) AS g FROM reach GROUP BY n),
sz AS (SELECT g, count(*) AS c FROM lab GROUP BY g)
SELECT lab.n.a AS app_id, lab.n.u AS user_id, lab.g.a AS group_app_id, lab.g.u AS group_user_id, sz.c AS group_size
FROM lab JOIN sz ON lab.g = sz.g
"""

USER_ATTRIBUTE_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, coalesce({_ms('updated_at')}, 0) AS ms FROM app_users),
v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id, user_id, ms ORDER BY statdate DESC NULLS LAST, id DESC NULLS LAST,
        {', '.join(f'{c} DESC NULLS LAST' for c in _USER_REST)}) AS rn FROM r) WHERE rn = 1),
a AS (
  SELECT app_id, user_id, phone, phone_bak AS collection_phone, wx_nickname AS nick_name,
         wx_name AS real_name, created_at AS user_created_at, extraInt AS user_from,
         is_seal AS user_identity, wx_account AS wx_id, wx_gender AS gender, age,
         year(try_strptime(birth, '%Y-%m-%d'))::INT AS birth_year,
         month(try_strptime(birth, '%Y-%m-%d'))::INT AS birth_month,
         day(try_strptime(birth, '%Y-%m-%d'))::INT AS birth_day, wx_country AS country,
         wx_province AS province, wx_city AS city, wx_email, industry, company, job, ms FROM v),
s AS (
  SELECT *, row({', '.join(USER_ATTRIBUTE_COLUMNS)}) AS state,
         row_number() OVER w AS n, lag(row({', '.join(USER_ATTRIBUTE_COLUMNS)})) OVER w AS before
  FROM a WINDOW w AS (PARTITION BY app_id, user_id ORDER BY ms)),
k AS (SELECT * FROM s WHERE n = 1 OR state IS DISTINCT FROM before)
SELECT {', '.join(USER_ATTRIBUTE_COLUMNS)}, make_timestamp(ms * 1000) AS valid_from,
       make_timestamp(lead(ms) OVER w * 1000) AS valid_to, lead(ms) OVER w IS NULL AS is_current
FROM k WINDOW w AS (PARTITION BY app_id, user_id ORDER BY ms)
"""

MEMBERSHIP_RENEWALS_MONTHLY_SQL = f"""
WITH m AS (
  SELECT id, app_id, user_id, {_ms('expire_at')} AS ends, {_ms('created_at')} AS made FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY coalesce({_ms('updated_at')}, 0) DESC, statdate DESC,
        expire_at DESC NULLS LAST, created_at DESC NULLS LAST, app_id DESC, user_id DESC) AS rn
    FROM member_purchases) WHERE rn = 1),
r AS (
  SELECT *, EXISTS (SELECT 1 FROM m n WHERE n.app_id = m.app_id AND n.user_id = m.user_id AND n.ends > m.ends
                    AND n.made <= m.ends + 2592000000) AS renewed
  FROM m WHERE ends < 1575158400000)
SELECT app_id, date_trunc('month', make_timestamp(ends * 1000))::DATE AS month, count(*) AS expired,
       count(*) FILTER (WHERE renewed) AS renewed, count(*) FILTER (WHERE renewed) / count(*) AS renewal_rate
FROM r GROUP BY ALL
"""
