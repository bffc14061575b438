"""Distinct visitors of any period, answered from one small summary for each tenant and day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userprism.functions.times import duckdb_epoch_ms as _ms
from userprism.functions.times import epoch_ms, utc_date
from userprism.session import scratch_path
from userprism.sinks.tables import overwrite_table
from userprism.sources.exports import read_export

Period = tuple[dt.date, dt.date]
MONTHS = [dt.date(2019 + m // 12, m % 12 + 1, 1) for m in range(13)]
ONE_DAY = dt.timedelta(days=1)
# The months, quarters and year of 2019, and a period that starts and ends within months.
PERIODS: tuple[Period, ...] = tuple(
    (MONTHS[i], MONTHS[i + n] - ONE_DAY) for n in (1, 3, 12) for i in range(0, 12, n)
) + ((dt.date(2019, 2, 10), dt.date(2019, 11, 5)),)


def daily_visitors(visits: DataFrame, precision: int = 14) -> DataFrame:
    """Per tenant and UTC day: the number of visits and a sketch of the distinct visitors.

    A sketch takes at most ``2 ** precision`` bytes, and a few bytes for each visitor of a
    small tenant; its relative error is about ``1 / sqrt(2 ** precision)``.
    """
    timed = visits.select("app_id", "user_id", utc_date(epoch_ms("visited_at")).alias("day")).where("day is not null")
    return timed.groupBy("app_id", "day").agg(F.count("*").alias("visits"), F.hll_sketch_agg("user_id", precision).alias("visitors"))


def period_visitors(days: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Visits and estimated distinct visitors of every tenant in each period, from daily summaries.

    Periods include both days and may overlap; those without a visit are absent.
    """
    asked = F.array(*(F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in periods))
    matching = days.select("*", F.explode(F.filter(asked, lambda p: F.col("day").between(p["first_day"], p["last_day"]))).alias("p"))
    return matching.groupBy("app_id", "p.first_day", "p.last_day").agg(
        F.sum("visits").alias("visits"), F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("approx_visitors")
    )


def visitors_in_any_period(spark: SparkSession, root: str, periods: Sequence[Period] = PERIODS, target: str | None = None) -> DataFrame:
    """Store the daily summaries of the visit log in ``target`` and answer ``periods`` from them."""
    stored = overwrite_table(spark, daily_visitors(read_export(spark, root, "page_visits")), target or scratch_path(spark, "daily_visitors"))
    return period_visitors(stored, periods)


# -- exact numbers as DuckDB SQL, used by the tests ----------------------------------------------

EXACT_VISITORS_SQL = f"""
SELECT app_id, a AS first_day, b AS last_day, count(*) AS visits, count(DISTINCT user_id) AS visitors
FROM (SELECT app_id, user_id, make_timestamp({_ms('visited_at')} * 1000)::DATE AS day FROM page_visits)
JOIN (VALUES {', '.join(f"(DATE '{a}', DATE '{b}')" for a, b in PERIODS)}) p(a, b) ON day BETWEEN a AND b GROUP BY ALL
"""
