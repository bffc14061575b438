"""Runs of consecutive days per key (gaps and islands).

Days are first reduced to distinct (key, day) pairs, so a key's window holds at most
one row per calendar day however many events it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_streaks(days: DataFrame, key: Sequence[str], day: str = "day") -> DataFrame:
    """Per key: ``check_in_days``, ``longest_streak``, ``last_day``, ``streak_at_end``.

    ``days`` may repeat a (key, day) pair; repeats count once.
    """
    key = list(key)
    distinct = days.select(*key, day).distinct()
    w = Window.partitionBy(*key).orderBy(day)
    island = F.date_sub(F.col(day), F.row_number().over(w).cast("int"))
    runs = distinct.withColumn("_island", island).groupBy(*key, "_island").agg(
        F.count("*").alias("_len"), F.max(day).alias("_end")
    )
    return runs.groupBy(*key).agg(
        F.sum("_len").cast("bigint").alias("check_in_days"),
        F.max("_len").cast("int").alias("longest_streak"),
        F.max("_end").alias("last_day"),
        F.max_by("_len", "_end").cast("int").alias("streak_at_end"),
    )
