"""Balanced shards that keep linked documents together, by label propagation.

Documents with equal texts are linked. They start in shards drawn by hash; then, round
by round, documents move towards the shard that holds most of their neighbours, as far
as that shard has room. Documents without links fill what is left, so that the shards'
row counts differ by one at most.

A group's documents in one deal (a hash bucket of 512) move as one, so the largest group
has at most 512 rows to join and nothing grows with its size. Places in a shard are
counted bucket by bucket: counts per bucket are summed first, then rows are numbered
within their bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from userprism.llm.columns import uniform, whole_text
from userprism.session import materialize

DEALS = 512


def numbered(rows: DataFrame, within: list[str], bucket: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with the place (from 0) of each among those with equal ``within``, by bucket and order."""
    sizes = rows.groupBy(*within, bucket).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(*within, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    local = F.row_number().over(Window.partitionBy(*within, bucket).orderBy(*order))
    placed = rows.withColumn("_local", local).join(bases, [*within, bucket])
    return placed.withColumn(name, F.col("_base") + F.col("_local") - 1).drop("_local", "_base")


def shares(total: int, shards: int) -> list[int]:
    """Rows of each shard: equal, and one more in the first ones."""
    return [total // shards + (i < total % shards) for i in range(shards)]


def choose(number: Column | str, values: list) -> Column:
    """The value at a number from 0."""
    return F.element_at(F.array(*map(F.lit, values)), F.col(number).cast("int") + 1 if isinstance(number, str) else number.cast("int") + 1)


def propagate(parts: DataFrame, shards: int, room: list[int], rounds: int) -> DataFrame:
    """Shards for linked parts (``text_key``, ``deal``, ``n``) after at most ``rounds`` of moves."""
    labels = materialize(parts.withColumn("shard", F.floor(uniform("text_key", "deal") * shards).cast("int")), "shard-labels")
    for turn in range(rounds):
        load = {row["shard"]: row["n"] for row in labels.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        free = [max(0, room[i] - load.get(i, 0)) for i in range(shards)]
        # A neighbour's shard counts if it has room; the own one always does.
        held = labels.groupBy("text_key").agg(*[F.sum(F.when(F.col("shard") == i, F.col("n")).otherwise(0)).alias(f"_{i}") for i in range(shards)])
        ranked = F.greatest(*[
            F.struct(F.when((F.lit(free[i]) > 0) | (F.col("shard") == i), F.col(f"_{i}")).otherwise(-1).alias("n"), F.lit(-i).alias("at"))
            for i in range(shards)
        ])
        wishes = labels.join(held, "text_key").select("text_key", "deal", "n", "shard", (-ranked["at"]).cast("int").alias("wish"))
        coming = {row["wish"]: row["n"] for row in wishes.where("wish <> shard").groupBy("wish").agg(F.sum("n").alias("n")).collect()}
        if not coming:
            break
        quota = [min(1.0, free[i] / coming[i]) if i in coming else 0.0 for i in range(shards)]
        moves = uniform("text_key", "deal", seed=turn + 1) < choose("wish", quota)
        labels = materialize(wishes.select("text_key", "deal", "n", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard")), "shard-labels")
    return labels


def shard_documents(docs: DataFrame, shards: int = 8, text: str = "text", rounds: int = 6) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and one), ``text_crc32``, ``shard`` and ``slot`` of every document.

    Shards' row counts differ by one at most; slots number a shard's documents from 0
    without gaps. Documents with equal texts share a shard unless it is full. A null
    text has size 1, the checksum of an empty text and links with other null or empty
    ones. Rows with a null or repeated ``doc_id`` are placed like any other; an empty
    table gives no rows; other columns are ignored.
    """
    whole = whole_text(text)
    # Two hashes and the size tell texts apart; the texts themselves aren't moved.
    keys = docs.select(
        "doc_id",
        (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        F.xxhash64(whole, F.crc32(whole.cast("binary"))).alias("text_key"),
        F.pmod(F.xxhash64("doc_id"), F.lit(DEALS)).cast("int").alias("deal"),
    )
    rows = materialize(keys, "shard-keys")
    room = shares(rows.count(), shards)
    parts = materialize(rows.groupBy("text_key", "deal").agg(F.count("*").alias("n")), "shard-parts")
    linked = parts.withColumn("all", F.sum("n").over(Window.partitionBy("text_key"))).where("all > 1").drop("all")
    labels = propagate(linked, shards, room, rounds)

    # Texts stay together in a bucket, so a full shard cuts few groups.
    bucket = F.pmod(F.col("text_key"), F.lit(DEALS)).cast("int") * DEALS + F.col("deal")
    labelled = rows.join(labels.select("text_key", "deal", "shard"), ["text_key", "deal"], "left").withColumn("bucket", bucket)
    order = ["text_key", "doc_id", "size"]
    first = materialize(numbered(labelled.where("shard is not null"), ["shard"], "bucket", order, "slot"), "shard-places")
    stays = F.col("slot") < choose("shard", room)
    taken = {row["shard"]: row["n"] for row in first.where(stays).groupBy("shard").agg(F.count("*").alias("n")).collect()}

    ends, end = [], 0
    for i in range(shards):
        end += room[i] - taken.get(i, 0)
        ends.append(end)
    left = labelled.where("shard is null").drop("shard").unionByName(first.where(~stays).drop("shard", "slot"))
    filled = numbered(left.withColumn("all", F.lit(0)), ["all"], "bucket", order, "at")
    shard = sum((F.col("at") >= e).cast("int") for e in ends[:-1]) if shards > 1 else F.lit(0)
    starts = [0, *ends[:-1]]
    offset = [taken.get(i, 0) - starts[i] for i in range(shards)]
    filled = filled.withColumn("shard", shard).withColumn("slot", F.col("at") + choose("shard", offset))
    columns = ["doc_id", "size", "text_crc32", "shard", "slot"]
    return first.where(stays).select(columns).unionByName(filled.select(columns))
