"""Membership reports over time: the peak number of members, and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userprism.functions.times import MS_PER_DAY, epoch_ms, parse_cutoff_ms
from userprism.functions.times import duckdb_epoch_ms as _ms
from userprism.operators.intervals import joined_intervals, running_counts
from userprism.plans.members import current_memberships
from userprism.sources.exports import read_export


def _terms(spark: SparkSession, root: str) -> DataFrame:
    """Start and end of every current membership that ends after it starts."""
    current = current_memberships(read_export(spark, root, "member_purchases"))
    return current.select("app_id", "user_id", epoch_ms("created_at").alias("starts"), epoch_ms("expire_at").alias("ends")).where("starts < ends")


def peak_concurrent_members(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's greatest number of members at one moment, from when and until when.

    A user with several memberships at once counts once.
    """
    counts = running_counts(joined_intervals(_terms(spark, root), ["app_id", "user_id"]), ["app_id"])
    peak = counts.groupBy("app_id").agg(F.max(F.struct("n", (-F.col("at")).alias("at"), "until")).alias("p"))
    return peak.select(
        "app_id", F.col("p.n").alias("peak_members"), F.timestamp_millis(-F.col("p.at")).alias("peak_from"), F.timestamp_millis("p.until").alias("peak_until")
    )


def membership_survival(spark: SparkSession, root: str, as_of: str = "2020-01-01 00:00:00", grace_days: int = 30) -> DataFrame:
    """Per tenant, the share of members still there after each number of days at which some left.

    Memberships that follow each other within ``grace_days`` are one stay. A stay whose end
    isn't ``grace_days`` past yet counts as long as it has lasted (the Kaplan-Meier estimate).
    """
    now, grace = parse_cutoff_ms(as_of), grace_days * MS_PER_DAY
    stays = joined_intervals(_terms(spark, root).where(F.col("starts") < now), ["app_id", "user_id"], grace).select(
        "app_id", F.floor((F.least("ends", F.lit(now)) - F.col("starts")) / MS_PER_DAY).cast("int").alias("days"), (F.col("ends") < now - grace).cast("long").alias("lost")
    )
    lengths = stays.groupBy("app_id", "days").agg(F.count("*").alias("n"), F.sum("lost").alias("lost"))
    by_days = Window.partitionBy("app_id").orderBy("days")
    left = lengths.withColumn("at_risk", F.sum("n").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))).where("lost > 0")
    survival = F.product(1 - F.col("lost") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return left.select("app_id", "days", "at_risk", "lost", survival.alias("survival"))


# -- expected results as DuckDB SQL, used by the tests ----------------------------------------------

_TERMS = f"""
m AS (SELECT app_id, user_id, {_ms('created_at')} AS s, {_ms('expire_at')} AS e FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY coalesce({_ms('updated_at')}, 0) DESC, statdate DESC,
            expire_at DESC NULLS LAST, created_at DESC NULLS LAST, app_id DESC, user_id DESC) AS rn
        FROM member_purchases) WHERE rn = 1),
t AS (SELECT * FROM m WHERE s < e)"""
PEAK_CONCURRENT_MEMBERS_SQL = f"""
WITH {_TERMS},
moments AS (SELECT DISTINCT app_id, unnest([s, e]) AS x FROM t),
n AS (SELECT a.app_id, a.x, count(DISTINCT t.user_id) AS n FROM moments a LEFT JOIN t ON t.app_id = a.app_id AND t.s <= a.x AND a.x < t.e GROUP BY ALL),
p AS (SELECT app_id, max(n) AS peak, min(x) FILTER (WHERE n = most) AS since FROM (SELECT *, max(n) OVER (PARTITION BY app_id) AS most FROM n) GROUP BY ALL)
SELECT p.app_id, peak AS peak_members, make_timestamp(since * 1000) AS peak_from, make_timestamp(min(x) * 1000) AS peak_until
FROM p JOIN n ON n.app_id = p.app_id AND n.x > since AND n.n < peak GROUP BY ALL
"""
MEMBERSHIP_SURVIVAL_SQL = f"""
WITH {_TERMS},
l AS (SELECT *, max(e) OVER (PARTITION BY app_id, user_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last
      FROM t WHERE s < 1577836800000),
r AS (SELECT *, sum((last IS NULL OR s > last + 2592000000)::INT) OVER (PARTITION BY app_id, user_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS stay FROM l),
y AS (SELECT app_id, (least(max(e), 1577836800000) - min(s)) // 86400000 AS days, max(e) < 1577836800000 - 2592000000 AS lost FROM r GROUP BY app_id, user_id, stay),
d AS (SELECT a.app_id, a.days, count(*) AS at_risk, count(*) FILTER (WHERE y.lost AND y.days = a.days) AS lost
      FROM (SELECT DISTINCT app_id, days FROM y WHERE lost) a JOIN y ON y.app_id = a.app_id AND y.days >= a.days GROUP BY ALL)
SELECT app_id, days::INT AS days, at_risk, lost, (SELECT product(1 - b.lost / b.at_risk) FROM d b WHERE b.app_id = d.app_id AND b.days <= d.days) AS survival
FROM d
"""
