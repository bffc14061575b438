"""Token id files: frequency-ranked ids in a byte-aligned variable-length code.

Ids are ranked by how often the corpus uses them, so that common ones take one byte.
Four ids share a control byte that holds their lengths (two bits each, one to four
bytes); the control bytes of a document stand apart from its data bytes, so numpy
decodes a whole document with one table lookup and no loop.

A set of token files is a folder with ``documents`` (Parquet; one row per document with
its control and data bytes, in folders ``part=N`` that follow each other in ascending
``doc_id`` order and are sorted within) and ``ranks`` (the id of each rank).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from userprism.llm.columns import arrow_function, whole_text
from userprism.llm.tokens import piece_tokenizer
from userprism.session import materialize

# Lengths of the four ids that a control byte describes, and the bytes that a length uses.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8)
USED = np.tri(4, 4, dtype=bool)
# Ids in a part; coded, they take about 32 MB.
PART_IDS = 16 << 20


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of 32-bit ranks; the last group is filled up with zeros."""
    filled = np.zeros(-(-len(ranks) // 4) * 4, "<u4")
    filled[: len(ranks)] = ranks
    extra = (filled > 0xFF).astype(np.uint8) + (filled > 0xFFFF) + (filled > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), filled.view(np.uint8).reshape(-1, 4)[USED[extra]].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` ranks behind the control and data bytes."""
    used = USED[LENGTHS[np.frombuffer(control, np.uint8)].ravel()]
    out = np.zeros(used.shape, np.uint8)
    out[used] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()[:count]


def write_token_files(
    docs: DataFrame, tokenizer: str, path: str, end_id: int, text: str = "text", parts: int | None = None
) -> None:
    """Encode every document, end it with ``end_id`` and write token files to the new folder ``path``.

    A null text is empty and yields the end id alone. Rows are kept one for one, repeated
    ones too; rows that share a ``doc_id`` stand next to each other, and null ids come
    first. An empty table gives an empty set of files. Columns beside ``doc_id`` and the
    text are ignored. ``parts`` folders of about equal row counts are written, each by a
    task of its own (default: one for each ``PART_IDS`` ids).
    """
    spark = docs.sparkSession

    def encode(texts: pa.Array) -> pa.Array:
        ids = piece_tokenizer(tokenizer).ids(texts)
        return pa.array([np.append(x, np.uint32(end_id)).astype("<u4").tobytes() for x in ids], pa.binary())

    encoded = materialize(docs.select("doc_id", arrow_function(encode, "binary")(whole_text(text)).alias("ids")), "token-ids")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                if len(found) > len(counts):
                    found, counts = counts, found
                counts[: len(found)] += found
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"id": seen, "n": counts[seen]})

    # One row per vocabulary entry at most, however large the corpus.
    used = encoded.select("ids").mapInArrow(tally, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counted = used.collect()
    parts = parts or 1 + sum(row["n"] for row in counted) // PART_IDS
    ranked = [row["id"] for row in sorted(counted, key=lambda row: (-row["n"], row["id"]))]
    spark.createDataFrame(list(enumerate(ranked)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")

    rank_of = np.zeros(max(ranked, default=0) + 1, "<u4")
    rank_of[ranked] = np.arange(len(ranked))
    # Where Spark's own range partitions of the doc_ids alone begin: one number per part.
    ranges = encoded.select("doc_id").repartitionByRange(parts, "doc_id").groupBy(F.spark_partition_id().alias("range"))
    starts = sorted(row["least"] for row in ranges.agg(F.min("doc_id").alias("least")).where("least is not null").collect())
    shared = spark.sparkContext.broadcast((rank_of, np.array(starts[1:], np.int64)))

    def pack(doc_ids: pa.Array, ids: pa.Array) -> pa.Array:
        rank_of, cuts = shared.value
        documents = [np.frombuffer(x.as_buffer(), "<u4") for x in ids]
        codes = [encode_ranks(rank_of[x]) for x in documents]
        return pa.StructArray.from_arrays(
            [
                pa.array(np.searchsorted(cuts, doc_ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), side="right"), pa.int32()),
                pa.array([len(x) for x in documents], pa.int64()),
                pa.array([x[0] for x in codes], pa.binary()),
                pa.array([x[1] for x in codes], pa.binary()),
            ],
            ["part", "n_tokens", "control", "data"],
        )

    packed = encoded.select("doc_id", arrow_function(pack, "part int, n_tokens long, control binary, data binary")("doc_id", "ids").alias("p"))
    rows = packed.select("doc_id", "p.*").repartitionById(max(1, len(starts)), "part").sortWithinPartitions("part", "doc_id", "n_tokens", "data")
    rows.write.partitionBy("part").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of a set of token files."""
    ranked = spark.read.parquet(f"{path}/ranks").orderBy("rank").select("id").toArrow().column(0).to_numpy()
    shared = spark.sparkContext.broadcast(ranked.astype("<u4"))

    def unpack(control: pa.Array, data: pa.Array, counts: pa.Array) -> pa.Array:
        id_of = shared.value
        rows = zip(control, data, counts.to_pylist())
        return pa.array([id_of[decode_ranks(c.as_buffer(), d.as_buffer(), n)].tobytes() for c, d, n in rows], pa.binary())

    schema = "doc_id long, n_tokens long, control binary, data binary, part int"
    files = spark.read.schema(schema).parquet(f"{path}/documents")
    return files.select("part", "doc_id", "n_tokens", arrow_function(unpack, "binary")("control", "data", "n_tokens").alias("ids"))


def with_starts(rows: DataFrame) -> DataFrame:
    """``rows`` of token files with ``start``: the number of ids of all documents before each.

    Sums run within each part; the parts' totals, one row each, are summed apart.
    Select only the columns needed before: they are shuffled by part.
    """
    in_part = Window.partitionBy("part").orderBy("doc_id", "n_tokens", *[c for c in rows.columns if c not in ("part", "doc_id", "n_tokens")])
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    bases = totals.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    running = F.sum("n_tokens").over(in_part.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    return rows.withColumn("_running", running).join(bases, "part").withColumn("start", F.col("_base") + F.col("_running")).drop("_base", "_running")
