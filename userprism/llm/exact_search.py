"""Exact search for the largest inner products by norm-bucketed retrieval.

Each task groups its vectors by length, longest first. A query's lowest kept score,
divided by its own length and the longest of a group, is the cosine that a vector of the
group must reach. Above one, the query skips the group; if it is high, partial products
over the strongest coordinates with a bound on the rest drop most of the group; if it is
low, only length prunes. What is left is verified by its full product.

Queries go out in blocks of bounded size, each with one pass over the vectors, which
are never shuffled: only each task's best scores are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userprism.llm.vectors import best_of, matrices, ranked
from userprism.session import materialize

FOUND = "query_id long, vec_id long, score long"


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows: doubles while they hold every sum, else 64-bit integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


class BucketSearch:
    """The best ``k`` candidates so far of each query, kept from group to group."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, focus: int = 16, steep: float = 0.5):
        self.ids, self.queries, self.k, self.focus, self.steep = ids, queries, k, focus, steep
        self.lengths = np.maximum(np.linalg.norm(queries, axis=1), 1e-300)
        self.limit = np.full(len(ids), -np.inf)
        self.found = [np.zeros(0, np.int64) for _ in range(3)]

    def add(self, ids: np.ndarray, vectors: np.ndarray, group: int = 2048) -> None:
        """Search candidates, grouped by length."""
        lengths = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        at = 0
        while at < len(order):
            near = lengths[order[at : at + group]] >= 0.9 * lengths[order[at]]
            rows = order[at : at + max(1, int(near.sum()))]
            self._search(ids[rows], vectors[rows], lengths[rows])
            at += len(rows)

    def _search(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        # A little slack keeps rounding from dropping a tie.
        cosine = self.limit / (self.lengths * max(lengths[0], 1e-300)) - 1e-9
        for asked in (np.flatnonzero(cosine <= self.steep), np.flatnonzero((cosine > self.steep) & (cosine <= 1))):
            if not len(asked):
                continue
            queries = self.queries[asked]
            if cosine[asked[0]] > self.steep:
                strong = np.argsort(-np.abs(queries).sum(0), kind="stable")[: self.focus]
                weak = np.setdiff1d(np.arange(queries.shape[1]), strong)
                rest = np.outer(np.linalg.norm(queries[:, weak], axis=1), np.linalg.norm(vectors[:, weak], axis=1))
                bound = queries[:, strong] @ vectors[:, strong].T + rest
                slack = 1e-9 * (self.lengths[asked] * lengths[0])
                rows = np.flatnonzero((bound >= (self.limit[asked] - slack)[:, None]).any(0))
            else:
                rows = np.flatnonzero(lengths >= (self.limit[asked] / self.lengths[asked]).min() * (1 - 1e-9))
            if len(rows):
                self._keep(asked, ids[rows], products(queries, vectors[rows]))

    def _keep(self, asked: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        other = ids[None, :] != self.ids[asked][:, None]
        least = self.limit[asked]
        if scores.shape[1] > self.k:
            others = np.where(other, scores, np.iinfo(np.int64).min)
            least = np.maximum(least, np.partition(others, -self.k, axis=1)[:, -self.k])
        query, column = np.nonzero(other & (scores >= least[:, None]))
        new = (asked[query], ids[column], scores[query, column])
        query, ids, scores = (np.concatenate(x) for x in zip(self.found, new))
        kept = best_of(query, ids, scores, self.k)
        self.found = [query[kept], ids[kept], scores[kept]]
        count = np.bincount(self.found[0], minlength=len(self.ids))
        full = count == self.k
        lowest = np.cumsum(count) - 1
        self.limit[full] = self.found[2][lowest[full]]


def search_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, block: int = 8192) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both frames have ``vec_id`` and ``embedding``. A component x counts as
    floor(``scale`` * x); the score is the inner product of these integers, and ties go
    to the smaller ``vec_id``. Vectors of a query's own id aren't its candidates; vectors
    of other dimensions aren't either. Vectors that are null, empty, or hold a null or
    non-finite component take no part, as rows without an id. Rows that repeat an id
    count each; a query that repeats one is asked once, with its smallest vector. Scores
    must fit 64-bit integers. Other columns are ignored.
    """
    spark, columns = vectors.sparkSession, ["vec_id", "embedding"]
    blocks = max(1, -(-queries.count() // block))
    results = []
    for number in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).select(columns).orderBy(columns).toArrow().combine_chunks()
        asked = {}
        if part.num_rows:
            ids, rows = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in part.columns)
            distinct = ((np.unique(i, return_index=True), m) for i, m in matrices(ids, rows))
            asked = {m.shape[1]: (i, np.floor(scale * m[first])) for (i, first), m in distinct}
        shared = spark.sparkContext.broadcast(asked)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            searches = {size: BucketSearch(ids, rows, k) for size, (ids, rows) in shared.value.items()}
            for batch in batches:
                for ids, rows in matrices(batch.column(0), batch.column(1)):
                    if rows.shape[1] in searches:
                        searches[rows.shape[1]].add(ids, np.floor(scale * rows))
            for s in searches.values():
                query, ids, scores = s.found
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (s.ids[query], ids, scores)], ["query_id", "vec_id", "score"])

        found = vectors.select(columns).mapInArrow(search, FOUND)
        if blocks > 1:
            found = materialize(found, "query-block")
            shared.destroy()
        results.append(found)
    return ranked(reduce(DataFrame.unionByName, results), k)
