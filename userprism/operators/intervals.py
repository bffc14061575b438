"""Intervals of time: joining those that touch, and counting how many run at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userprism.functions.times import MS_PER_DAY


def joined_intervals(intervals: DataFrame, key: Sequence[str], gap_ms: int = 0) -> DataFrame:
    """``key``, ``starts`` and ``ends`` of runs of intervals, each beginning at most ``gap_ms`` after the latest end before it."""
    distinct = intervals.groupBy(*key, "starts").agg(F.max("ends").alias("ends"))
    earlier = Window.partitionBy(*key).orderBy("starts").rowsBetween(Window.unboundedPreceding, -1)
    until_now = earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max("ends").over(earlier)
    marked = distinct.withColumn("begins", F.when(last.isNull() | (F.col("starts") > last + gap_ms), F.col("starts")))
    runs = marked.withColumn("run", F.max("begins").over(until_now))
    return runs.groupBy(*key, "run").agg(F.max("ends").alias("ends")).withColumnRenamed("run", "starts")


def running_counts(intervals: DataFrame, key: Sequence[str]) -> DataFrame:
    """``key``, ``at``, ``until`` and ``n``: how many intervals run from each moment at which their number changes.

    Ends are exclusive; ``until`` is the next change, null at the last. Changes are summed
    within each day and moved on by the sum of all days before, so a key's whole history is
    never in one task.
    """
    change = lambda at, by: intervals.select(*key, F.col(at).alias("at"), F.lit(by).alias("change"))
    changes = change("starts", 1).unionByName(change("ends", -1)).groupBy(*key, "at").agg(F.sum("change").alias("change"))
    changes = changes.where("change <> 0").withColumn("day", F.floor(F.col("at") / MS_PER_DAY))
    by_day = Window.partitionBy(*key).orderBy("day")
    days = changes.groupBy(*key, "day").agg(F.sum("change").alias("total"), F.min("at").alias("first")).select(
        *key, "day", F.coalesce(F.sum("total").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first").over(by_day).alias("next_day"),
    )
    in_day = Window.partitionBy(*key, "day").orderBy("at")
    return changes.join(days, [*key, "day"]).select(
        *key, "at", F.coalesce(F.lead("at").over(in_day), "next_day").alias("until"), (F.col("before") + F.sum("change").over(in_day)).alias("n")
    )
