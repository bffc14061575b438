"""Activity reports: daily tenant traffic, retention, learning, exams, communities,
check-in streaks, answer lengths and per-user last activity.

Reports that span several exports project each one to a small common shape
(tenant, user, time, source) and union them, so one grouped pass answers the report
with no joins between exports.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userprism.functions.times import duckdb_epoch_ms as _ms
from userprism.functions.times import epoch_ms, parse_cutoff_ms, utc_date
from userprism.operators.streaks import day_streaks
from userprism.sources.exports import ACTIVITY_TABLES, read_export

LEARNING_TABLES = ("checkins", "exam_entries", "exercise_answers", "community_members")


def _valid_visits(spark: SparkSession, root: str) -> DataFrame:
    visits = read_export(spark, root, "page_visits").select(
        "app_id", "user_id", epoch_ms("visited_at").alias("ms")
    )
    return visits.where(F.col("ms").isNotNull()).withColumn("day", utc_date("ms"))


def tenant_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and UTC day: visits, distinct visitors and anonymous visits."""
    return _valid_visits(spark, root).groupBy("app_id", "day").agg(
        F.count("*").alias("visits"),
        F.countDistinct("user_id").alias("visitors"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("anonymous_visits"),
    )


def approx_daily_unique_visitors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per tenant and UTC day: exact visits and a HyperLogLog++ visitor estimate."""
    return _valid_visits(spark, root).groupBy("app_id", "day").agg(
        F.count("*").alias("visits"),
        F.approx_count_distinct("user_id", rsd).alias("approx_visitors"),
    )


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Users by week of first visit, and how many of them visit in each later week.

    Each user's set of visit weeks is collected first (bounded by the calendar, so a
    very active user is one small row), then exploded against its first week.
    """
    visits = _valid_visits(spark, root).where(
        F.col("app_id").isNotNull() & F.col("user_id").isNotNull()
    )
    weeks = visits.groupBy("app_id", "user_id").agg(
        F.collect_set(F.trunc("day", "week")).alias("weeks")
    )
    per_user = weeks.select(
        "app_id", F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
    )
    counts = per_user.groupBy(
        "app_id",
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
    ).agg(F.count("*").alias("active_users"))
    cohort = Window.partitionBy("app_id", "cohort_week")
    size = F.max(F.when(F.col("week_offset") == 0, F.col("active_users"))).over(cohort)
    return counts.select(
        "app_id",
        "cohort_week",
        "week_offset",
        size.alias("cohort_size"),
        "active_users",
        (F.col("active_users") / size).cast("double").alias("retention"),
    )


def learning_engagement_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and week: check-ins, exam entries, answers, community joins and
    distinct active learners across the four learning exports."""
    parts = []
    for table in LEARNING_TABLES:
        user_col, time_col = ACTIVITY_TABLES[table]
        parts.append(
            read_export(spark, root, table).select(
                "app_id",
                F.col(user_col).alias("user_id"),
                epoch_ms(time_col).alias("ms"),
                F.lit(table).alias("src"),
            )
        )
    rows = reduce(DataFrame.unionByName, parts).where(
        F.col("ms").isNotNull() & F.col("app_id").isNotNull()
    )
    week = F.trunc(utc_date("ms"), "week").alias("week")

    def n(table: str):
        return F.count(F.when(F.col("src") == table, 1))

    return rows.groupBy("app_id", week).agg(
        n("checkins").alias("checkins"),
        n("exam_entries").alias("exam_entries"),
        n("exercise_answers").alias("exercise_answers"),
        n("community_members").alias("community_joins"),
        F.countDistinct("user_id").alias("active_learners"),
    )


def exam_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per exam: entries, participants and score statistics."""
    return read_export(spark, root, "exam_entries").groupBy("app_id", "exam_id").agg(
        F.count("*").alias("entries"),
        F.countDistinct("user_id").alias("participants"),
        F.count("score").alias("scored"),
        F.avg("score").cast("double").alias("avg_score"),
        F.max("score").alias("max_score"),
        F.min("score").alias("min_score"),
    )


def community_growth_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per community and UTC month: new memberships and the running total."""
    rows = read_export(spark, root, "community_members").select(
        "app_id", "community_id", epoch_ms("created_at").alias("ms")
    ).where(F.col("app_id").isNotNull() & F.col("community_id").isNotNull() & F.col("ms").isNotNull())
    monthly = rows.groupBy(
        "app_id", "community_id", F.trunc(utc_date("ms"), "month").alias("month")
    ).agg(F.count("*").alias("new_members"))
    running = Window.partitionBy("app_id", "community_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("cumulative_members", F.sum("new_members").over(running).cast("bigint"))


def checkin_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per user key and activity: check-in days, longest and final consecutive runs."""
    rows = read_export(spark, root, "checkins").select(
        "app_id", "user_id", "activity_id", epoch_ms("created_at").alias("ms")
    )
    rows = rows.where(
        F.col("app_id").isNotNull() & F.col("user_id").isNotNull()
        & F.col("activity_id").isNotNull() & F.col("ms").isNotNull()
    ).select("app_id", "user_id", "activity_id", utc_date("ms").alias("day"))
    return day_streaks(rows, ["app_id", "user_id", "activity_id"]).select(
        "app_id", "user_id", "activity_id", "check_in_days", "longest_streak", "last_day",
        "streak_at_end",
    )


# Code points with the Unicode White_Space property (tab to carriage return, space,
# next line, no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space).
WHITE_SPACE = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITE_SPACE_CHARS = "".join(map(chr, WHITE_SPACE))


def _nfc_trimmed_length(text: pd.Series) -> pd.Series:
    """Code points after NFC normalisation and trimming Unicode white space; null
    for a blank answer (null, exactly ``NULL`` or only white space)."""
    import unicodedata

    def one(s):
        if s is None or s == "NULL":
            return None
        t = unicodedata.normalize("NFC", s).strip(WHITE_SPACE_CHARS)
        return len(t) if t else None

    return text.map(one).astype("Int32")


def nfc_trimmed_length(c):
    """Arrow-batched pandas function computing ``_nfc_trimmed_length`` on a column."""
    return F.pandas_udf(_nfc_trimmed_length, T.IntegerType())(c)


def exercise_answer_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Per exercise: answers, blank answers, mean and longest real answer length.

    Only the length itself (Unicode normalisation) runs in Python, as an Arrow-batched
    pandas function; grouping stays in the JVM.
    """
    rows = read_export(spark, root, "exercise_answers").where(
        F.col("app_id").isNotNull() & F.col("exercise_id").isNotNull()
    ).select("app_id", "exercise_id", nfc_trimmed_length("content").alias("len"))
    return rows.groupBy("app_id", "exercise_id").agg(
        F.count("*").alias("answers"),
        F.count(F.when(F.col("len").isNull(), 1)).alias("blank_answers"),
        F.avg("len").cast("double").alias("avg_length"),
        F.max("len").cast("int").alias("max_length"),
    )


def activity_events(spark: SparkSession, root: str, tables=tuple(ACTIVITY_TABLES)) -> DataFrame:
    """(app_id, user_id, ms, src) over the activity exports; ms is null when invalid."""
    parts = []
    for table in tables:
        user_col, time_col = ACTIVITY_TABLES[table]
        parts.append(
            read_export(spark, root, table).select(
                "app_id",
                F.col(user_col).alias("user_id"),
                epoch_ms(time_col).alias("ms"),
                F.lit(table).alias("src"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def user_last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid activity time per user key, and the export it came from."""
    # One plain maximum for each export is grouped by hashing; the greatest (time, name) pair would sort all events.
    latest = activity_events(spark, root).groupBy("app_id", "user_id").agg(
        *[F.max(F.when(F.col("src") == table, F.col("ms"))).alias(table) for table in ACTIVITY_TABLES]
    )
    last = F.greatest(*ACTIVITY_TABLES)
    source = F.coalesce(*[F.when(F.col(table) == last, F.lit(table)) for table in sorted(ACTIVITY_TABLES)])
    return latest.select("app_id", "user_id", last.alias("last_activity_ms"), source.alias("last_source"))


def inactive_users(
    spark: SparkSession, root: str, since: str | _dt.datetime = "2019-10-01 00:00:00"
) -> DataFrame:
    """Registered user keys with no valid activity at or after ``since``.

    Registered keys and activity events go through one grouped pass (a tagged
    union), so no join is needed to find keys without recent events.
    """
    registered = read_export(spark, root, "app_users").where(
        F.col("app_id").isNotNull() & F.col("user_id").isNotNull()
    ).select("app_id", "user_id", F.lit(None).cast("bigint").alias("ms"), F.lit(True).alias("reg"))
    events = activity_events(spark, root).where(
        F.col("app_id").isNotNull() & F.col("user_id").isNotNull()
    ).select("app_id", "user_id", "ms", F.lit(False).alias("reg"))
    per_key = registered.unionByName(events).groupBy("app_id", "user_id").agg(
        F.max("reg").alias("reg"), F.max("ms").alias("last_activity_ms")
    )
    cut = F.lit(parse_cutoff_ms(since))
    return per_key.where(
        F.col("reg") & (F.col("last_activity_ms").isNull() | (F.col("last_activity_ms") < cut))
    ).select("app_id", "user_id", "last_activity_ms")


def multi_source_user_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant: distinct users per activity export, and over all exports how many
    users appear in two or more of them."""
    events = activity_events(spark, root).where(
        F.col("app_id").isNotNull() & F.col("user_id").isNotNull()
    )
    per_user = events.groupBy("app_id", "user_id").agg(F.collect_set("src").alias("srcs"))
    # Each user counts once under every export it appears in and once under "all".
    per_source = per_user.select(
        "app_id",
        F.explode(F.concat("srcs", F.array(F.lit("all")))).alias("source"),
        (F.size("srcs") >= 2).alias("multi"),
    )
    return per_source.groupBy("app_id", "source").agg(
        F.count("*").alias("users"),
        F.when(F.col("source") == "all", F.count(F.when(F.col("multi"), 1))).alias("multi_source_users"),
    )


# -- expected results as DuckDB SQL, used by the tests ----------------------------------------------

_VISITS = f"(SELECT *, {_ms('visited_at')} AS ms FROM page_visits) v"

TENANT_DAILY_ACTIVITY_SQL = f"""
SELECT app_id, make_timestamp(ms * 1000)::DATE AS day, count(*) AS visits,
       count(DISTINCT user_id) AS visitors, count(*) FILTER (WHERE user_id IS NULL) AS anonymous_visits
FROM {_VISITS} WHERE ms IS NOT NULL GROUP BY ALL
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH uw AS (SELECT DISTINCT app_id, user_id, date_trunc('week', make_timestamp(ms * 1000)::DATE) AS week
            FROM {_VISITS} WHERE ms IS NOT NULL AND app_id IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT app_id, user_id, min(week) AS cohort_week FROM uw GROUP BY ALL),
a AS (SELECT c.app_id, c.cohort_week::DATE AS cohort_week,
             (date_diff('day', c.cohort_week, uw.week) // 7)::INT AS week_offset, count(*) AS active_users
      FROM uw JOIN c USING (app_id, user_id) GROUP BY ALL),
s AS (SELECT app_id, cohort_week, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT a.app_id, a.cohort_week, week_offset, cohort_size, active_users,
       active_users / cohort_size AS retention
FROM a JOIN s ON a.app_id = s.app_id AND a.cohort_week = s.cohort_week::DATE
"""


def _events_sql(tables) -> str:
    parts = []
    for t in tables:
        u, tc = ACTIVITY_TABLES[t]
        parts.append(f"SELECT app_id, {u} AS user_id, {_ms(tc)} AS ms, '{t}' AS src FROM {t}")
    return "(" + " UNION ALL ".join(parts) + ") e"


LEARNING_ENGAGEMENT_WEEKLY_SQL = f"""
SELECT app_id, date_trunc('week', make_timestamp(ms * 1000)::DATE)::DATE AS week,
       count(*) FILTER (WHERE src = 'checkins') AS checkins,
       count(*) FILTER (WHERE src = 'exam_entries') AS exam_entries,
       count(*) FILTER (WHERE src = 'exercise_answers') AS exercise_answers,
       count(*) FILTER (WHERE src = 'community_members') AS community_joins,
       count(DISTINCT user_id) AS active_learners
FROM {_events_sql(LEARNING_TABLES)} WHERE ms IS NOT NULL AND app_id IS NOT NULL GROUP BY ALL
"""

EXAM_SCORE_SUMMARY_SQL = """
SELECT app_id, exam_id, count(*) AS entries, count(DISTINCT user_id) AS participants,
       count(score) AS scored, avg(score)::DOUBLE AS avg_score, max(score) AS max_score,
       min(score) AS min_score
FROM exam_entries GROUP BY ALL
"""

COMMUNITY_GROWTH_MONTHLY_SQL = f"""
SELECT *, sum(new_members) OVER (PARTITION BY app_id, community_id ORDER BY month)::BIGINT AS cumulative_members
FROM (SELECT app_id, community_id, date_trunc('month', make_timestamp(ms * 1000)::DATE)::DATE AS month,
             count(*) AS new_members
      FROM (SELECT *, {_ms('created_at')} AS ms FROM community_members) c
      WHERE app_id IS NOT NULL AND community_id IS NOT NULL AND ms IS NOT NULL GROUP BY ALL)
"""

CHECKIN_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT app_id, user_id, activity_id, make_timestamp(ms * 1000)::DATE AS day
           FROM (SELECT *, {_ms('created_at')} AS ms FROM checkins) c
           WHERE app_id IS NOT NULL AND user_id IS NOT NULL AND activity_id IS NOT NULL AND ms IS NOT NULL),
i AS (SELECT *, day - (row_number() OVER (PARTITION BY app_id, user_id, activity_id ORDER BY day))::INT AS isl FROM d),
r AS (SELECT app_id, user_id, activity_id, isl, count(*) AS len, max(day) AS e FROM i GROUP BY ALL)
SELECT app_id, user_id, activity_id, sum(len)::BIGINT AS check_in_days, max(len)::INT AS longest_streak,
       max(e) AS last_day, arg_max(len, e)::INT AS streak_at_end
FROM r GROUP BY ALL
"""

USER_LAST_ACTIVITY_SQL = f"""
SELECT app_id, user_id, max(ms) AS last_activity_ms,
       first(src ORDER BY ms DESC NULLS LAST, src) FILTER (WHERE ms IS NOT NULL) AS last_source
FROM {_events_sql(tuple(ACTIVITY_TABLES))} GROUP BY ALL
"""

INACTIVE_USERS_SQL = f"""
WITH a AS (SELECT app_id, user_id, max(ms) AS m FROM {_events_sql(tuple(ACTIVITY_TABLES))} GROUP BY ALL),
r AS (SELECT DISTINCT app_id, user_id FROM app_users WHERE app_id IS NOT NULL AND user_id IS NOT NULL)
SELECT r.app_id, r.user_id, a.m AS last_activity_ms
FROM r LEFT JOIN a ON r.app_id = a.app_id AND r.user_id = a.user_id
WHERE a.m IS NULL OR a.m < 1569888000000
"""

MULTI_SOURCE_USER_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT app_id, user_id, src FROM {_events_sql(tuple(ACTIVITY_TABLES))}
           WHERE app_id IS NOT NULL AND user_id IS NOT NULL)
SELECT app_id, src AS source, count(*) AS users, NULL::BIGINT AS multi_source_users FROM d GROUP BY ALL
UNION ALL
SELECT app_id, 'all', count(*), count(*) FILTER (WHERE n >= 2)
FROM (SELECT app_id, user_id, count(*) AS n FROM d GROUP BY ALL) GROUP BY app_id
"""


_WS_SQL = " || ".join(f"chr({c})" for c in WHITE_SPACE)
EXERCISE_ANSWER_LENGTHS_SQL = f"""
SELECT app_id, exercise_id, count(*) AS answers, count(*) FILTER (WHERE len IS NULL) AS blank_answers,
       avg(len)::DOUBLE AS avg_length, max(len)::INT AS max_length
FROM (SELECT app_id, exercise_id,
             CASE WHEN content IS NULL OR content = 'NULL' THEN NULL
                  ELSE nullif(length(trim(nfc_normalize(content), {_WS_SQL})), 0) END AS len
      FROM exercise_answers WHERE app_id IS NOT NULL AND exercise_id IS NOT NULL)
GROUP BY ALL
"""
