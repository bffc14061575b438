"""Token counts of texts by a two-tier lookup inside the map tasks.

The corpus' frequent pieces and their token counts form a table of bounded size that
every worker holds. A piece outside it is looked up in the worker's own cache and
encoded when new. Pieces are never shuffled: each task keeps a bounded summary of
frequent pieces, and only these summaries meet.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userprism.llm.columns import arrow_function, whole_text
from userprism.llm.tokens import LONGEST_KEPT, piece_tokenizer, without_marks


def keep_frequent(counts: Counter, size: int) -> Counter:
    """At most ``size`` counters, each lowered by the largest count that had to go.

    Summaries lowered this way can be added and lowered again: a piece with more than
    one in ``size`` of all occurrences is always among the survivors.
    """
    if len(counts) <= size:
        return counts
    least = sorted(counts.values(), reverse=True)[size]
    return Counter({piece: n - least for piece, n in counts.items() if n > least})


def frequent_pieces(texts: DataFrame, tokenizer: str, size: int) -> list[str]:
    """Up to ``size`` of the most frequent pieces of the one-column frame ``texts``."""

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pickle

        worker, counts = piece_tokenizer(tokenizer, True), Counter()
        for batch in batches:
            found = worker.pieces(batch.column(0))[0].flatten().dictionary_encode()
            times = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
            found = without_marks(found.dictionary)[0].dictionary_encode()
            times = np.bincount(found.indices.to_numpy(), times, len(found.dictionary)).astype(np.int64)
            most = np.argsort(-times, kind="stable")[:size]
            counts.update(dict(zip(found.dictionary.take(pa.array(most)).to_pylist(), times[most].tolist())))
            counts = keep_frequent(counts, 4 * size)
        kept = {k: n for k, n in keep_frequent(counts, size).items() if len(k) <= LONGEST_KEPT}
        yield pa.RecordBatch.from_pydict({"summary": [pickle.dumps(kept)]})

    def merge(a: bytes, b: bytes) -> bytes:
        import pickle

        return pickle.dumps(dict(keep_frequent(Counter(pickle.loads(a)) + Counter(pickle.loads(b)), size)))

    import pickle

    summaries = texts.mapInArrow(summary, "summary binary").rdd.map(lambda row: bytes(row[0]))
    return list(pickle.loads(summaries.treeReduce(merge, depth=3))) if summaries.getNumPartitions() else []


def count_tokens(
    docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 2048, table_size: int = 50_000
) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is a tokenizer file that all workers reach. Counts are those of whole
    texts without added special tokens; special strings inside a text count as the
    tokenizer takes them by default. A null text counts as empty: no bytes, no tokens.
    Columns of the three names are replaced; all others stay, and so do repeated rows.
    ``table_size`` bounds the shared table and decides speed alone.
    """
    spark = docs.sparkSession
    own = piece_tokenizer(tokenizer, True)
    own.frequent = {}
    table = {}
    for piece in frequent_pieces(docs.select(whole_text(text)), tokenizer, table_size):
        if (value := own.recall(piece)) is not None:
            table[piece] = value
    shared = spark.sparkContext.broadcast(table)

    def count(texts: pa.Array) -> pa.Array:
        worker = piece_tokenizer(tokenizer, True)
        worker.frequent = shared.value
        return pa.array(worker.count(texts), pa.int64())

    return docs.withColumns({
        "n_bytes": F.octet_length(whole_text(text)).cast("long"),
        "n_tokens": arrow_function(count, "long")(whole_text(text)),
    }).withColumn("over_limit", F.col("n_tokens") > limit)
