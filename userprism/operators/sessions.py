"""Sessionization of event streams per key, safe for very active keys.

A session starts at a key's first event and wherever the gap from the previous event
exceeds ``gap_ms`` (a gap of exactly ``gap_ms`` stays in the session).

A window over all events of a key would put a very active user's whole history in
one task. Instead events are cut into fixed time chunks (default one hour):

1. Within each (key, chunk) a window finds the gaps inside the chunk.
2. A per-chunk summary (first and last event, last internal session start) is small:
   at most one row per key and active hour. A window over a key's chunks carries the
   previous chunk's last event and the latest session start across chunk borders.
3. The summary joins back to its chunk's events; the events are already partitioned
   by (key, chunk), so only the summary moves.

Every event ends up with the start moment of its session; the result is exact for
any chunk size. Key parts must be non-null (filter such rows first): the summary joins
back on plain equality, so the chunk-partitioned events are not shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_START = "session_start_ms"


def assign_sessions(
    events: DataFrame,
    key: Sequence[str],
    ts_ms: str,
    gap_ms: int,
    chunk_ms: int = 3_600_000,
) -> DataFrame:
    """Add ``session_start_ms`` (epoch ms of the session's first event) to each event."""
    key = list(key)
    chunked = events.withColumn("_chunk", F.floor(F.col(ts_ms) / F.lit(chunk_ms)))
    in_chunk = Window.partitionBy(*key, "_chunk").orderBy(ts_ms)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag(ts_ms).over(in_chunk)
    marked = chunked.withColumn(
        "_inner_start", F.when(F.col(ts_ms) - prev > F.lit(gap_ms), F.col(ts_ms))
    ).withColumn("_run_start", F.max("_inner_start").over(running))

    summary = marked.groupBy(*key, "_chunk").agg(
        F.min(ts_ms).alias("_cmin"),
        F.max(ts_ms).alias("_cmax"),
        F.max("_inner_start").alias("_clast_inner"),
    )
    by_chunk = Window.partitionBy(*key).orderBy("_chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.lag("_cmax").over(by_chunk)
    first_starts = prev_max.isNull() | (F.col("_cmin") - prev_max > F.lit(gap_ms))
    summary = summary.withColumn(
        "_first_start", F.when(first_starts, F.col("_cmin"))
    ).withColumn(
        "_clast_start", F.coalesce("_clast_inner", "_first_start")
    ).withColumn(
        "_carried", F.max("_clast_start").over(before)
    ).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(key)],
        F.col("_chunk").alias("_key_chunk"),
        F.coalesce("_first_start", "_carried").alias("_chunk_first_session"),
    )

    cond = [F.col(k) == F.col(f"_key{i}") for i, k in enumerate(key)]
    cond.append(F.col("_chunk") == F.col("_key_chunk"))
    joined = marked.join(summary, cond, "inner")
    return joined.select(
        *events.columns,
        F.coalesce("_run_start", "_chunk_first_session").alias(SESSION_START),
    )


def session_summaries(
    events: DataFrame,
    key: Sequence[str],
    ts_ms: str,
    item: str,
    gap_ms: int,
    chunk_ms: int = 86_400_000,
) -> DataFrame:
    """One row per session: key, ``session_start_ms``, ``session_end_ms``, ``events``
    and ``distinct_items`` (distinct non-null ``item``).

    1. Events are shuffled once by (key, chunk); a window marks gaps inside a chunk
       and the rows collapse, in the same stage, to *local sessions* (first and last
       moment, event count, the set of items seen in that stretch of the chunk).
    2. A local session further than ``gap_ms`` from both ends of its chunk is a whole
       session. With chunks of a day these are nearly all, and they go no further.
    3. The others may continue in the next chunk. They are disjoint in time, so a session
       starts at one whose first moment is more than ``gap_ms`` after the previous one's
       last. That window runs over at most two local sessions per active chunk of a key.
    4. The item sets of these are exploded and counted distinct per session.
    Key parts must be non-null.
    """
    key = list(key)
    ts = F.col(ts_ms)
    chunked = events.withColumn("_chunk", F.floor(ts / F.lit(chunk_ms)))
    in_chunk = Window.partitionBy(*key, "_chunk").orderBy(ts_ms)
    breaks = F.when(ts - F.lag(ts_ms).over(in_chunk) > F.lit(gap_ms), 1).otherwise(0)
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (
        chunked.withColumn("_brk", breaks)
        .withColumn("_local", F.sum("_brk").over(running))
        .groupBy(*key, "_chunk", "_local")
        .agg(
            F.min(ts_ms).alias("_lmin"),
            F.max(ts_ms).alias("_lmax"),
            F.count("*").alias("_n"),
            F.collect_set(item).alias("_items"),
        )
    )
    begin = F.col("_chunk") * F.lit(chunk_ms)
    apart = (F.col("_lmin") - begin >= F.lit(gap_ms)) & (begin + F.lit(chunk_ms) - F.col("_lmax") > F.lit(gap_ms))
    whole = local.where(apart).select(
        *key, F.col("_lmin").alias(SESSION_START), F.col("_lmax").alias("session_end_ms"),
        F.col("_n").alias("events"), F.size("_items").cast("bigint").alias("distinct_items"),
    )

    by_time = Window.partitionBy(*key).orderBy("_lmin")
    prev_end = F.lag("_lmax").over(by_time)
    starts = F.when(prev_end.isNull() | (F.col("_lmin") - prev_end > F.lit(gap_ms)), F.col("_lmin"))
    labelled = local.where(~apart).withColumn("_start", starts).withColumn(
        SESSION_START, F.max("_start").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    exploded = labelled.select(
        *key, SESSION_START, "_lmax", "_n", F.posexplode_outer("_items").alias("_pos", "_item")
    )
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return whole.unionByName(exploded.groupBy(*key, SESSION_START).agg(
        F.max("_lmax").alias("session_end_ms"),
        F.sum(F.when(first, F.col("_n"))).alias("events"),
        F.countDistinct("_item").alias("distinct_items"),
    ))
