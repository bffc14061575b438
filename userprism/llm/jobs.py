"""Jobs over a dataset folder with the tables ``documents``, ``labels`` and ``embeddings``.

Each takes the session and the folder, applies one operator to its whole table with
production settings and returns compact columns of the result: identifiers, sizes,
checksums and scores.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userprism.llm import personal_data
from userprism.llm.centroids import cluster_vectors
from userprism.llm.columns import read_table, span_text
from userprism.llm.exact_search import search_products
from userprism.llm.mixing import mix_sources
from userprism.llm.near_copies import near_copy_groups
from userprism.llm.near_search import search_nearest
from userprism.llm.packing import pack_documents
from userprism.llm.secrets import KINDS, find_secrets, learn_formats
from userprism.llm.sharding import shard_documents
from userprism.llm.token_counts import count_tokens
from userprism.llm.token_files import read_token_files, with_starts, write_token_files
from userprism.llm.toxicity import ToxicSpans, fit_toxicity, score_toxicity
from userprism.session import scratch_path


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all, by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, root: str) -> ToxicSpans:
    """The toxicity model fitted on labelled documents that aren't held out."""
    return fit_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels").where(~held_out()))


def largest_products(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others, exactly."""
    vectors = read_table(spark, root, "embeddings")
    return search_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    groups = near_copy_groups(read_table(spark, root, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def count_of(spans: Column, kind: int) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's credentials: counts by pattern, a checksum of their places, and all places."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, learn_formats(docs)).drop("text")
    of_kind = {f"n_{kind}": count_of(F.col("secrets"), i) for i, kind in enumerate(KINDS[:3])}
    base = span_text(F.filter("secrets", lambda x: x["kind"] < 3), KINDS)
    return found.withColumns(of_kind).select(
        "doc_id", *of_kind, F.sha2(base.cast("binary"), 256).alias("base_sha256"), span_text(F.col("secrets"), KINDS).alias("spans")
    )


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; ``held_out`` marks documents that training never saw."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard among eight of equal row counts, with equal texts together."""
    placed = shard_documents(read_table(spark, root, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector, found in posting lists."""
    vectors = read_table(spark, root, "embeddings")
    return search_nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it exceeds 2048 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("word_bpe_49k.json"), limit=2048).drop("text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1, window=2048)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), path, end_id=2)
    read = read_token_files(spark, path).select("part", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return with_starts(read).select("doc_id", "start", "n_tokens", "ids_crc32")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 3, 1, 2 in turn."""
    mixed = mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: counts by kind, a checksum of their places, and all places with those the trees add."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs))
    of_kind = {f"n_{kind}": count_of(F.col("sure"), i) for i, kind in enumerate(personal_data.KINDS)}
    return found.withColumns(of_kind).select(
        "doc_id", *of_kind, F.sha2(span_text(F.col("sure"), personal_data.KINDS).cast("binary"), 256).alias("base_sha256"),
        span_text(F.array_sort(F.concat("sure", "added")), personal_data.KINDS).alias("spans"),
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's cluster among 16 after three rounds, its distance, and a checksum of the centroid."""
    placed = cluster_vectors(read_table(spark, root, "embeddings"), clusters=16, rounds=3, size=64, scale=64, seed=1)
    written = F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary")
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(written, 256).alias("centroid_sha256"))
