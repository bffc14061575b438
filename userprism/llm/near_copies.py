"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

A fingerprint of 64 bits is cut into a ring of five segments. If two fingerprints differ
in at most d bits, some segment starts a chain in which the differences of the first l
segments never exceed l * d / 5, for every l. With d = 4 the first segment is then
equal and the first two differ in one bit at most. Fingerprints meet under keys made
of such a first segment and the next one with one bit masked; pairs whose chain breaks
its budget later are dropped, and the full distance decides on the rest.

Fingerprints meet only once per distinct value, a key's links leave its task as a
spanning forest instead of all pairs, and a crowded key is dealt out block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userprism.llm.columns import arrow_function, whole_text
from userprism.operators.graph import connected_components
from userprism.session import materialize

WIDTHS = (13, 13, 13, 13, 12)
SHIFTS = (0, 13, 26, 39, 52)
HASH_SEED = 42
LOW_BITS = np.uint64(0x0101010101010101)
# Fingerprints whose keys one task makes; each has 64 of them.
PART_PRINTS = 1 << 14


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set where over half of the hashes have them set."""
    # Eight counters of one byte share a word; they can't overflow within 255 hashes.
    lanes = (hashes >> np.arange(8, dtype=np.uint64)[:, None]) & LOW_BITS
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
    counts = sums.view(np.uint8).reshape(8, -1, 8).sum(1, dtype=np.int64)
    return int(np.packbits(counts.T.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the runs of ``shingle`` words; a shorter text is one run, an empty one gives zero."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    runs = zip([0, *ends], ends[shingle - 1 :]) if len(words) >= shingle else [(0, ends[-1])]
    return majority_bits(np.array([xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in runs], np.uint64))


def fingerprints(docs: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """``docs`` with ``print``, the fingerprint as a signed 64-bit number."""

    def hashed(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(x.as_buffer().to_pybytes(), shingle) for x in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return docs.withColumn("print", arrow_function(hashed, "long")(whole_text(text)))


def ring_keys(prints: np.ndarray) -> np.ndarray:
    """Keys (one row per fingerprint) of every first segment with the next one, one bit masked."""
    segments = [(prints >> np.uint64(s)) & np.uint64((1 << w) - 1) for s, w in zip(SHIFTS, WIDTHS)]
    columns = []
    for i in range(5):
        second = segments[(i + 1) % 5]
        for bit in range(WIDTHS[(i + 1) % 5]):
            key = np.uint64((i * 13 + bit) << 26) | segments[i] << np.uint64(13) | second & ~np.uint64(1 << bit)
            columns.append(key.astype(np.int64))
    return np.stack(columns, axis=1)


def in_small_parts(prints: DataFrame) -> DataFrame:
    """The fingerprints in partitions of about ``PART_PRINTS``, however small the files are that hold them."""
    return prints.repartition(prints.count() // PART_PRINTS + 1, "print")


def within_budget(a: np.ndarray, b: np.ndarray, first: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs keep every chain budget from their first segment on, and the full distance."""
    masks = np.array([((1 << w) - 1) << s for s, w in zip(SHIFTS, WIDTHS)], np.uint64)
    differing, spent, good = a ^ b, np.zeros(len(a), np.int64), np.ones(len(a), bool)
    for length in range(1, 5):
        spent += np.bitwise_count(differing & masks[(first + length - 1) % 5])
        good &= spent <= length * distance // 5
    return good & (np.bitwise_count(differing) <= distance)


def spanning_links(group: np.ndarray, prints: np.ndarray, first: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is linked within each run of equal ``group``, at most one less than rows."""
    parent, links = np.arange(len(group)), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    step, at = 1, np.arange(len(group) - 1)
    while len(at := at[at + step < len(group)]) and len(at := at[group[at] == group[at + step]]):
        apart = at[parent[at] != parent[at + step]]
        near = apart[within_budget(prints[apart], prints[apart + step], first[apart], distance)]
        for i in near.tolist():
            a, b = root(i), root(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((i, i + step))
        if len(near):
            while len(np.flatnonzero(parent != parent[parent])):
                parent = parent[parent]
        step += 1
    return links


def print_links(prints: DataFrame, distance: int, crowd: int = 4096) -> DataFrame:
    """Links ``src``, ``dst`` between rows of distinct fingerprints (``print``, ``node``).

    Rows whose fingerprints differ in at most ``distance`` bits (up to 4) are connected
    by links. A key with more than ``crowd`` rows is dealt out as pairs of blocks, so
    that no task holds it whole.
    """
    if distance > 4:
        raise ValueError("the ring's keys find distances of up to 4 bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 2000) for at in range(0, len(batch), 2000)):
                keys = ring_keys(part.column(0).to_numpy().view(np.uint64))
                columns = (np.repeat(part.column(i).to_numpy(), keys.shape[1]) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), *map(pa.array, columns)], ["key", "print", "node"])

    rows = in_small_parts(prints.select("print", "node")).mapInArrow(keyed, "key long, print long, node long")
    crowded = materialize(rows.groupBy("key").count().where(F.col("count") > crowd), "crowded-keys")
    blocks = F.ceil(F.col("count") / crowd).cast("int")
    own = F.pmod(F.xxhash64("print"), F.coalesce(blocks, F.lit(1)))
    dealt = (
        rows.join(crowded, "key", "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(blocks, F.lit(1)) - 1)))
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print", "node")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def found(columns: list[np.ndarray]) -> pa.RecordBatch:
            key, low, high, prints, nodes = columns
            change = (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
            group = np.concatenate([[0], np.cumsum(change)])
            links = np.array(spanning_links(group, prints.view(np.uint64), (key >> 26) // 13, distance), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(nodes[links[:, 0]]), pa.array(nodes[links[:, 1]])], ["src", "dst"])

        for batch in batches:
            if not len(batch):
                continue
            columns = [batch.column(i).to_numpy() for i in range(5)]
            if held:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            # The last group may go on in the next batch.
            same = np.logical_and.reduce([c == c[-1] for c in columns[:3]])
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            held = [c[cut:] for c in columns]
            if cut:
                yield found([c[:cut] for c in columns])
        if held:
            yield found(held)

    together = dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return together.mapInArrow(linked, "src long, dst long").distinct()


def grouped_prints(docs: DataFrame, shingle: int, distance: int, text: str) -> DataFrame:
    """``doc_id``, ``text_key``, ``print``, ``component_id`` and ``group`` of every row.

    ``group`` names what links connect, also where no row has a ``doc_id``.
    """
    texts = docs.select("doc_id", F.xxhash64(whole_text(text)).alias("text_key"), whole_text(text).alias("text"))
    prints = materialize(fingerprints(texts, shingle).select("doc_id", "text_key", "print"), "fingerprints")
    named = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    links = materialize(print_links(named.select("print", F.col("print").alias("node")), distance), "fingerprint-links")
    both = links.unionByName(links.select(F.col("src").alias("dst"), F.col("dst").alias("src")))
    reached = connected_components(both.select(F.col("src").alias("node")).distinct(), both).select(F.col("node").alias("print"), "label")
    least = reached.join(named, "print").groupBy("label").agg(F.min("least").alias("reached"))
    linked = named.join(reached.join(least, "label"), "print", "left").select(
        "print", F.coalesce("label", "print").alias("group"), F.when(F.col("label").isNull(), F.col("least")).otherwise(F.col("reached")).alias("component_id")
    )
    return prints.join(materialize(linked, "fingerprint-groups"), "print")


def near_copy_groups(docs: DataFrame, shingle: int = 4, distance: int = 4, text: str = "text") -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every document.

    Fingerprints that differ in at most ``distance`` bits link their documents;
    ``component_id`` is the smallest ``doc_id`` that links reach, the document itself
    included. Null and blank texts have fingerprint zero and are linked like any other.
    Repeated rows stay, and different texts under one ``doc_id`` are documents of their own.
    Rows without a ``doc_id`` are linked, too; a group of such rows alone has a null
    component. Other columns are ignored.
    """
    return grouped_prints(docs, shingle, distance, text).select("doc_id", "print", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``.

    A row without a ``doc_id`` is kept only if no near copy has one. Of different texts under
    the same ``doc_id`` each stays unless it is a near copy, and of repeated rows one stays.
    """
    # Nulls are told apart by the text's key, so that both keys can be compared plainly.
    own_id, key = F.coalesce("doc_id", F.lit(0)), lambda text_key: F.xxhash64(F.isnull("doc_id"), text_key)
    order = F.struct(F.isnull("doc_id").alias("nameless"), own_id.alias("own_id"), key("text_key").alias("key"))
    first = grouped_prints(docs, shingle, distance, text).groupBy("group").agg(F.min(order).alias("first"))
    chosen = materialize(first.select("first.own_id", "first.key"), "kept-documents")
    rows = docs.select(F.struct(*docs.columns).alias("row"), own_id.alias("own_id"), key(F.xxhash64(whole_text(text))).alias("key"))
    return rows.join(chosen, ["own_id", "key"], "left_semi").dropDuplicates(["own_id", "key"]).select("row.*")
