"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, secrets are
redacted, sources are mixed to their target weights, and what is left is packed. Each
stage takes the documents that the one before kept; its result is written as Parquet
and read again, so that a failure repeats one stage only, and deleted after the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userprism.llm.columns import read_table
from userprism.llm.jobs import tokenizer_file, toxicity_model
from userprism.llm.mixing import mix_sources, mixed_rows
from userprism.llm.near_copies import keep_one_per_group
from userprism.llm.packing import pack_documents
from userprism.llm.secrets import find_secrets, learn_formats, redact
from userprism.llm.toxicity import score_toxicity
from userprism.session import discard, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    return score_toxicity(docs, toxicity_model(spark, sf_dir)).where("score < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs, shingle=4, distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced and ``n_chars`` brought up to date where they were."""
    found = find_secrets(docs, learn_formats(docs))
    text = redact(F.col("text"), F.col("secrets"))
    changed = found.withColumn("text", text).withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return changed.select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, shuffled within shards."""
    return mixed_rows(mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens, with their ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, window=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table of a dataset folder to packed sequences."""
    docs, last = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        if last:
            discard(spark, last)
        docs, last = spark.read.parquet(path), path
    return docs
