"""Co-occurrence counts with top-k per item, without all pairs of a heavy owner.

``co(P, Q)`` is the number of distinct owners (users) holding both items P and Q of
the same tenant. Enumerating the pairs of every owner's item set costs the square of
its size, which for one very active user is unbounded. Owners are split:

* **light** owners (at most ``max_items`` items) contribute explicit pairs, at most
  ``max_items ** 2`` per owner, exploded one by one from their item list;
* **heavy** owners contribute through item *classes*: items held by exactly the same
  heavy owners, told apart by the owners' number and two 64-bit hashes of them.
  ``co(P, Q) = light(P, Q) + overlap(class of P, class of Q)``, where the overlap of two
  classes is counted once by a join on the owner. Items of a class that are not
  light-linked to P share one count, so a class is ranked as one candidate with a
  multiplicity and expanded to its items only when its count makes the top k.

No row ever holds a heavy owner's items or an item's owners.

The per-item table and the explicit candidates are written once to the shared
scratch folder, since several branches read them.

Ranks are competition ranks (``1 + number of candidates with a strictly greater
count``), so ties at the boundary keep every tied item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userprism.session import materialize


def co_occurrence_parts(
    holdings: DataFrame, tenant: str, owner: str, item: str, max_items: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What co-occurrence counts are made of, as three tables.

    * pairs: ``p``, ``q`` and ``light``, the light owners that hold both;
    * items: every item with its ``class`` (null when no heavy owner holds it);
    * overlaps: ``class_p``, ``class_q`` with its ``class_size``, and ``shared``, the heavy
      owners of both (a class overlaps with itself, too).
    """
    held = holdings.select(tenant, owner, item).distinct()
    sizes = held.groupBy(tenant, owner).agg((F.count("*") > max_items).alias("_heavy"))
    held = materialize(held.join(sizes, [tenant, owner]), "co-occurrence-holdings")

    # Explicit pairs of light owners; only their (bounded) item lists are collected.
    lists = held.where(~F.col("_heavy")).groupBy(tenant, owner).agg(F.collect_list(item).alias("_items"))
    pairs = lists.select(tenant, "_items", F.explode("_items").alias("p")).select(
        tenant, "p", F.explode("_items").alias("q")
    ).where(F.col("p") < F.col("q"))
    # Each pair is counted in one order and then given in both.
    counted = pairs.groupBy(tenant, "p", "q").agg(F.count("*").alias("light"))
    both = F.array(F.struct("p", "q"), F.struct(F.col("q").alias("p"), F.col("p").alias("q")))
    light = counted.select(tenant, F.explode(both).alias("_pair"), "light").select(tenant, "_pair.p", "_pair.q", "light")

    # The class of every item; null when no heavy owner holds it.
    heavy = held.where(F.col("_heavy")).select(tenant, owner, item)
    classed = heavy.groupBy(tenant, item).agg(
        F.struct(
            F.count("*").alias("owners"),
            F.bit_xor(F.xxhash64(owner)).alias("hash"),
            F.bit_xor(F.xxhash64(owner, F.lit(1))).alias("second_hash"),
        ).alias("class")
    )
    items = held.select(tenant, item).distinct().join(classed, [tenant, item], "left")
    items = materialize(items, "co-occurrence-items")

    # Heavy owners that two classes share, through one item standing for each class.
    classes = items.where(F.col("class").isNotNull()).groupBy(tenant, "class").agg(
        F.min(item).alias(item), F.count("*").alias("class_size")
    )
    holders = heavy.join(classes, [tenant, item]).select(tenant, owner, "class", "class_size")
    overlaps = (
        holders.select(tenant, owner, F.col("class").alias("class_p"))
        .join(holders.withColumnRenamed("class", "class_q"), [tenant, owner])
        .groupBy(tenant, "class_p", "class_q", "class_size")
        .agg(F.count("*").alias("shared"))
    )
    return light, items, materialize(overlaps, "co-occurrence-overlaps")


def top_co_occurring(
    holdings: DataFrame,
    tenant: str,
    owner: str,
    item: str,
    k: int = 5,
    max_items: int = 50,
) -> DataFrame:
    """(tenant, item, related_item, co, rank) with co >= 1 and rank <= k.

    ``holdings`` has one row per (tenant, owner, item), all non-null; repeats allowed.
    """
    light, items, overlaps = co_occurrence_parts(holdings, tenant, owner, item, max_items)

    # Explicit candidates: light pairs plus the heavy overlap of the two items.
    of_p = items.select(tenant, F.col(item).alias("p"), F.col("class").alias("class_p"))
    of_q = items.select(tenant, F.col(item).alias("q"), F.col("class").alias("class_q"))
    explicit = (
        light.join(of_p, [tenant, "p"])
        .join(of_q, [tenant, "q"])
        .join(overlaps, [tenant, "class_p", "class_q"], "left")
        .select(tenant, "p", "q", "class_q", (F.col("light") + F.coalesce("shared", F.lit(0))).alias("co"))
    )
    explicit = materialize(explicit, "co-occurrence-pairs")

    # Class candidates: per item P and class sharing a heavy owner with it.
    shared = of_p.join(overlaps, [tenant, "class_p"]).withColumnRenamed("shared", "co")
    linked = explicit.groupBy(tenant, "p", "class_q").agg(F.count("*").alias("_linked"))
    class_cands = shared.join(linked, [tenant, "p", "class_q"], "left").select(
        tenant, "p", "class_q", "co",
        (
            F.col("class_size")
            - F.coalesce("_linked", F.lit(0))
            - F.when(F.col("class_p") == F.col("class_q"), 1).otherwise(0)
        ).alias("mult"),
    ).where(F.col("mult") > 0)

    # Rank the distinct counts of each item, weighting classes by their multiplicity.
    values = explicit.select(tenant, "p", "co", F.lit(1).cast("bigint").alias("mult")).unionByName(
        class_cands.select(tenant, "p", "co", F.col("mult").cast("bigint"))
    )
    per_value = values.groupBy(tenant, "p", "co").agg(F.sum("mult").alias("mult"))
    above = Window.partitionBy(tenant, "p").orderBy(F.desc("co")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = per_value.withColumn(
        "rank", (F.coalesce(F.sum("mult").over(above), F.lit(0)) + 1).cast("int")
    ).where((F.col("rank") <= k) & (F.col("co") >= 1)).select(tenant, "p", "co", "rank")

    explicit_out = explicit.join(ranked, [tenant, "p", "co"]).select(tenant, "p", "q", "co", "rank")
    class_out = (
        class_cands.join(ranked, [tenant, "p", "co"])
        .join(of_q, [tenant, "class_q"])
        .where(F.col("q") != F.col("p"))
        .join(explicit.select(tenant, "p", "q"), [tenant, "p", "q"], "left_anti")
        .select(tenant, "p", "q", "co", "rank")
    )
    return explicit_out.unionByName(class_out).select(
        tenant,
        F.col("p").alias(item),
        F.col("q").alias(f"related_{item}"),
        F.col("co").cast("bigint").alias("co"),
        "rank",
    )
