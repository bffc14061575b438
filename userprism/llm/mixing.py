"""Sources mixed to target weights by a multivariate-hypergeometric splitting tree.

Each source's documents fall into up to 4096 blocks by hash, which is a random order of
the source. A source's target says how many whole passes over its blocks the mix takes,
and how far the last pass goes. These exact quotas of blocks are split among the output
shards: at every node of a binary tree the left half draws its blocks from what the node
holds, as if from an urn. A shard takes its own stretch of each source's order, so no
block is drawn twice in a pass, and shuffles its documents by itself.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userprism.llm.columns import uniform, whole_text
from userprism.session import materialize

BLOCKS = 4096
# Rows of a plan that may be broadcast: a hundred sources, about 40 MB.
BROADCAST_BLOCKS = 100 * BLOCKS


def target_sizes(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Targets in proportion to weights that sum to ``share`` of all sizes, none above ``most`` times its size.

    What a source can't take is shared by weight among the others, until none is above.
    """
    targets = [0.0] * len(sizes)
    open_, left = {i for i, n in enumerate(sizes) if n > 0}, share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), all shards within one block of equal totals."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    draw = round(int(quotas.sum()) * left / shards)
    # Source by source, which is the multivariate draw for any number of blocks.
    taken, rest = np.zeros_like(quotas), int(quotas.sum())
    for i, n in enumerate(quotas.tolist()):
        rest -= n
        taken[i] = rng.hypergeometric(n, rest, draw) if n and draw and rest else min(n, draw)
        draw -= taken[i]
    return np.vstack([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


def block_order(words: np.ndarray, blocks: np.ndarray, target: float) -> tuple[np.ndarray, int]:
    """Each block's place in its source's order (-1: no such block) and the number of blocks drawn.

    Whole passes take every block. The last pass takes blocks while they fit the rest of
    the target, then the one block that brings the sum closest to it, if any does.
    """
    total, order = int(words.sum()), np.argsort(blocks, kind="stable")
    passes = int(target // total) if total else 0
    rest = target - passes * total
    sums = np.cumsum(words[order])
    drawn = int(np.searchsorted(sums, rest, side="right"))
    gap = rest - (sums[drawn - 1] if drawn else 0)
    if drawn < len(order):
        closing = drawn + int(np.argmin(np.abs(words[order[drawn:]] - gap)))
        if abs(words[order[closing]] - gap) < gap:
            order = np.concatenate([order[:drawn], order[[closing]], np.delete(order[drawn:], closing - drawn)])
            drawn += 1
    places = np.full(BLOCKS, -1)
    places[blocks[order]] = np.arange(len(order))
    return places, passes * len(order) + drawn


def plan_mix(
    sizes: DataFrame, weights: list[float], share: float, most: float, shards: int, seed: int
) -> DataFrame:
    """For each block its source's size and target and ``shards``, the output shard of each copy.

    ``sizes`` has ``source``, ``block`` and ``words``. Only a few numbers per source come to
    Spark's driver; what concerns a block stays in tables.
    """
    spark = sizes.sparkSession
    totals = {row["source"]: row["n"] for row in sizes.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    goals = target_sizes([totals[s] for s in sources], [w for w, _ in zip(cycle(weights), sources)], share, most)
    wanted = dict(zip(sources, goals))

    def order(group: pd.DataFrame) -> pd.DataFrame:
        source = group["source"].iloc[0]
        source, blocks = None if pd.isna(source) else source, group["block"].to_numpy(np.int64)
        places, drawn = block_order(group["words"].to_numpy(np.int64), blocks, wanted[source])
        return pd.DataFrame({"source": source, "block": blocks, "place": places[blocks], "blocks": len(blocks), "drawn": drawn})

    orders = materialize(sizes.groupBy("source").applyInPandas(order, "source string, block int, place long, blocks int, drawn long"), "block-orders")
    rows = {row["source"]: row for row in orders.where("place = 0").select("source", "blocks", "drawn").collect()}
    quotas = np.array([rows[s]["drawn"] for s in sources], np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, np.random.default_rng(seed)), axis=0).T if sources else []
    plan = [(s, totals[s], float(wanted[s]), rows[s]["blocks"], rows[s]["drawn"], [int(x) for x in e]) for s, e in zip(sources, ends)]
    schema = "mix_source string, source_size long, target double, blocks int, drawn long, ends array<long>"
    planned = orders.select("source", "block", "place").join(
        spark.createDataFrame(plan, schema), F.col("source").eqNullSafe(F.col("mix_source"))
    )
    copies = F.greatest(F.lit(0), F.ceil((F.col("drawn") - F.col("place")) / F.col("blocks"))).cast("int")
    drawn = F.transform(F.sequence(F.lit(0), copies - 1), lambda i: F.col("place") + i * F.col("blocks"))
    taken = F.transform(drawn, lambda at: F.size(F.filter("ends", lambda end: end <= at)))
    dealt = F.when(copies > 0, taken).otherwise(F.array().cast("array<int>"))
    return planned.select(F.col("source").alias("plan_source"), F.col("block").alias("plan_block"), "source_size", "target", dealt.alias("shards"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 16,
    seed: int = 0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``shards``: the output shard of each copy that the mix takes.

    Size is the number of words between ASCII blanks. Sources, sorted by code point with
    null last, take the weights in turn; targets sum to ``share`` of all words and none is
    above ``most`` times its source. A document that isn't taken has no shards. Null
    texts have no words. Repeated rows are taken together. A source without words is
    never taken. Columns of the four names are replaced; all others stay.
    """
    spread = F.coalesce("doc_id", F.xxhash64(whole_text(text)))
    sized = docs.withColumns({
        "size": F.regexp_count(whole_text(text), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        "_mix_source": F.col(source).cast("string"),
        "_mix_block": F.pmod(F.xxhash64(F.lit(seed), spread), F.lit(BLOCKS)).cast("int"),
    })
    blocks = sized.groupBy(F.col("_mix_source").alias("source"), F.col("_mix_block").alias("block"))
    sizes = materialize(blocks.agg(F.sum("size").alias("words")), "mix-blocks")
    plan = plan_mix(sizes, list(weights), share, most, shards, seed)
    # Beyond this size documents are joined by source and block, which spreads a hot source.
    plan = F.broadcast(plan) if sizes.count() <= BROADCAST_BLOCKS else plan
    kept = sized.drop("source_size", "target", "shards")
    same = kept["_mix_source"].eqNullSafe(plan["plan_source"]) & (kept["_mix_block"] == plan["plan_block"])
    return kept.join(plan, same).drop("_mix_source", "_mix_block", "plan_source", "plan_block")


def mixed_rows(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: a row for each copy taken, with its ``shard``, every shard shuffled by itself."""
    rows = mixed.withColumn("shard", F.explode("shards")).drop("shards")
    dealt = rows.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "shard"))
    width = F.pmod(F.col("_order"), F.lit(int(mixed.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return dealt.repartition("shard", width).sortWithinPartitions("shard", "_order").drop("_order")
