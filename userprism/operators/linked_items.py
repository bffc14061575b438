"""The best linked items of every owner, without a row for each owner and candidate.

With weights of what an owner holds and counts between items, a candidate's score is the
sum of weight * count over the owner's items. Nearly every owner is linked to nearly every
item of its tenant, so a join would write owners * items rows and shuffle many more. Here
the holdings meet the links in blocks, as in a product of two matrices: a task adds up one
owner's scores in one array at a time and returns only the best.

A tenant's links are cut by target and its owners by hash, so that a block has a bounded
number of links and holdings however large the tenant is.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_linked(
    holdings: DataFrame,
    links: DataFrame,
    tenant: str,
    owner: Sequence[str],
    n: int,
    holdings_at_once: int = 2_000_000,
    links_at_once: int = 16_000_000,
) -> DataFrame:
    """Per owner, up to ``n`` targets it doesn't hold with the highest scores above 0, as
    ``target``, ``score`` and ``position`` (from 1); ties go to smaller targets.

    ``holdings`` has ``source`` and ``weight`` for each ``tenant`` and ``owner`` columns,
    ``links`` has ``source``, ``target`` and ``count`` for each tenant; no pair comes twice.
    Sources and targets are integers; what has the same number is the same item.
    """
    cuts = links.groupBy(tenant).agg(
        F.ceil(F.count("*") / links_at_once).alias("_parts"), (F.max("target") + 1).alias("_end")
    ).join(holdings.groupBy(tenant).agg(F.ceil(F.count("*") / holdings_at_once).alias("_groups")), tenant)
    block = [tenant, "_group", "_part"]

    part = F.floor(F.col("target") * F.col("_parts") / F.col("_end"))
    lists = links.join(cuts, tenant).groupBy(tenant, "source", "_groups", part.alias("_part")).agg(
        F.collect_list(F.struct("target", "count")).alias("_links")
    ).select(
        tenant, F.explode(F.sequence(F.lit(0), F.col("_groups") - 1)).alias("_group"), "_part", "source",
        F.col("_links.target").alias("targets"), F.col("_links.count").alias("counts"),
    )
    owners = holdings.groupBy(tenant, *owner).agg(F.collect_list(F.struct("source", "weight")).alias("_held")).join(cuts, tenant).select(
        tenant, *owner, F.pmod(F.xxhash64(*owner), "_groups").alias("_group"),
        F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"),
        F.col("_held.source").alias("sources"), F.col("_held.weight").alias("weights"),
    )

    def best(held: pd.DataFrame, linked: pd.DataFrame) -> pd.DataFrame:
        out = held[[tenant, *owner]].copy()
        if linked.empty or held.empty:
            return out.head(0).assign(targets=[], scores=[])
        low = min(t.min() for t in linked["targets"])
        width = max(t.max() for t in linked["targets"]) - low + 1
        rows = {s: (t - low, c) for s, t, c in zip(linked["source"], linked["targets"], linked["counts"])}
        found = [_best_of(s, w, rows, low, width, n) for s, w in zip(held["sources"], held["weights"])]
        return out.assign(targets=[t for t, _ in found], scores=[s for _, s in found])

    fields = ", ".join(f"`{c}` {holdings.schema[c].dataType.simpleString()}" for c in (tenant, *owner))
    found = owners.groupBy(*block).cogroup(lists.groupBy(*block)).applyInPandas(best, f"{fields}, targets array<long>, scores array<double>")
    pairs = F.zip_with("targets", "scores", lambda t, s: F.struct((-s).alias("low"), t.alias("target")))
    merged = found.groupBy(tenant, *owner).agg(F.flatten(F.collect_list(pairs)).alias("_all"))
    return merged.select(tenant, *owner, F.posexplode(F.slice(F.array_sort("_all"), 1, n)).alias("_at", "_best")).select(
        tenant, *owner, F.col("_best.target").alias("target"), (-F.col("_best.low")).alias("score"), (F.col("_at") + 1).alias("position")
    )


def _best_of(sources: np.ndarray, weights: np.ndarray, rows: dict, low: int, width: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """One owner's best targets among ``width`` from ``low`` on, and their scores."""
    scores = np.zeros(width)
    for source, weight in zip(sources.tolist(), weights.tolist()):
        if source in rows:
            targets, counts = rows[source]
            scores[targets] += weight * counts
    own = sources - low
    scores[own[(own >= 0) & (own < width)]] = 0
    at = np.flatnonzero(scores > 0)
    if len(at) > n:
        at = at[scores[at] >= np.partition(scores[at], -n)[-n]]
    at = at[np.lexsort((at, -scores[at]))][:n]
    return at + low, scores[at]
