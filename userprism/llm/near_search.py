"""Approximate nearest neighbours by cosine from balanced posting lists.

Centroids of a bounded sample define the lists. A vector goes to its nearest list and,
near a boundary, to the others that are hardly farther. Queries find their lists in a
neighbour graph of the centroids, which each worker holds, and read those whose distance
is within a ratio of the nearest. Long lists are dealt out in parts of bounded size that
are searched apart, so a vector with very many copies crowds no task.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userprism.llm.vectors import best_of, matrices, ranked
from userprism.session import materialize

# A vector goes to this many lists at most.
HOMES = 8


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class CentroidGraph:
    """Centroids of unit vectors, balanced in size, with links between near ones."""

    def __init__(self, sample: np.ndarray, lists: int, rounds: int = 12, links: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        sample = np.unique(sample, axis=0)
        self.centroids = sample[rng.permutation(len(sample))[:lists]]
        fill = np.zeros(len(self.centroids))
        for _ in range(rounds):
            # Crowded centroids look a little farther away, which evens the lists out.
            nearest = np.argmax(sample @ self.centroids.T - 0.05 * fill, axis=1)
            sizes = np.bincount(nearest, minlength=len(self.centroids))
            fill = 0.5 * fill + 0.5 * (sizes / max(sizes.mean(), 1) - 1)
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, nearest, sample)
            norms = np.linalg.norm(sums, axis=1)
            self.centroids = np.where(norms[:, None] > 1e-9, sums / np.maximum(norms, 1e-9)[:, None], self.centroids)
        near = self.centroids @ self.centroids.T
        self.links = np.argsort(-near, axis=1, kind="stable")[:, 1 : links + 1]

    def distances(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * rows @ self.centroids.T))

    def homes(self, rows: np.ndarray, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Vector and list of every posting: the nearest list, and others within ``ratio`` of its distance."""
        away = self.distances(rows)
        order = np.argsort(away, axis=1, kind="stable")[:, :most]
        near = np.take_along_axis(away, order, 1)
        row, place = np.nonzero(near <= ratio * near[:, :1])
        return row, order[row, place]

    def nearest(self, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Each vector with its ``most`` nearest lists, however far they are."""
        order = np.argsort(self.distances(rows), axis=1, kind="stable")[:, :most]
        return np.repeat(np.arange(len(rows)), order.shape[1]), order.ravel()

    def route(self, query: np.ndarray, ratio: float, patience: int = 24) -> list[int]:
        """Lists within ``ratio`` of the nearest one's distance, found along the graph's links."""
        away = lambda i: float(np.sqrt(max(0.0, 2 - 2 * query @ self.centroids[i])))
        starts = range(0, len(self.centroids), max(1, len(self.centroids) // 8))
        seen = {i: away(i) for i in starts}
        heap, best, idle = [(d, i) for i, d in seen.items()], min(seen.values()), 0
        heapq.heapify(heap)
        while heap and idle < patience:
            d, at = heapq.heappop(heap)
            idle = 0 if d <= ratio * best else idle + 1
            fresh = [i for i in self.links[at].tolist() if i not in seen]
            if fresh:
                for i, x in zip(fresh, np.sqrt(np.maximum(0, 2 - 2 * self.centroids[fresh] @ query)).tolist()):
                    seen[i] = x
                    heapq.heappush(heap, (x, i))
                    best = min(best, x)
        return [i for i, d in seen.items() if d <= ratio * best]

    def needed_reach(self, sample: np.ndarray, boundary: float, most: int, k: int, recall: float, queries: int = 500) -> float:
        """The ratio at which queries read a ``recall`` share of their neighbours' lists, by the sample.

        Neighbours within the sample are farther than those among all vectors, so the
        ratio is on the safe side.
        """
        step = max(1, len(sample) // queries)
        near = sample[::step] @ sample.T
        near[np.arange(len(near)), np.arange(len(near)) * step] = -np.inf
        found = np.argsort(-near, axis=1, kind="stable")[:, : min(k, len(sample) - 1)]
        row, home = self.homes(sample, boundary, most)
        first = np.searchsorted(row, np.arange(len(sample) + 1))
        away = self.distances(sample[::step])
        least = np.maximum(away.min(1), 1e-9)
        ratios = [away[q, home[first[i] : first[i + 1]]].min() / least[q] for q, ids in enumerate(found) for i in ids]
        return float(np.quantile(ratios, recall)) if ratios else 1.0


def best_cosines(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest by cosine, computed alike for equal vectors, its own id left out."""
    rough = unit(queries) @ unit(rows).T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -2.0)
    query, column = np.nonzero(rough >= np.maximum(least - 1e-12, -2)[:, None])
    a, b = queries[query], rows[column]
    exact = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))
    kept = best_of(query, ids[column], exact, k)
    return query_ids[query[kept]], ids[column[kept]], exact[kept]


def search_nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    sample: int = 20_000,
    list_size: int = 400,
    boundary: float = 1.06,
    recall: float = 0.95,
    part: int = 20_000,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) of each query's ``k`` nearest found.

    Both frames have ``vec_id`` and ``embedding``. Every vector is indexed; centroids are
    fitted on up to ``sample`` of them (those with the smallest hashes), about one for
    each ``list_size`` vectors and at most a tenth of the sample. Vectors within
    ``boundary`` times the distance to their nearest centroid go to other lists too;
    queries read all lists within the ratio of theirs that finds a ``recall`` share of the
    sample's own neighbours. A query that finds fewer than ``k`` there reads farther lists,
    at last all of them. Ties go to the smaller
    ``vec_id``. Vectors that are null, zero or hold a null or non-finite component take
    no part, nor do those whose dimension isn't the sample's most common one, or rows
    without an id. Other columns are ignored.
    """
    spark, columns = vectors.sparkSession, ["vec_id", "embedding"]
    schema = "query_id long, vec_id long, score double"
    total = vectors.count()
    chosen = vectors.where("vec_id is not null and embedding is not null").select(columns).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample)
    table = chosen.toArrow().combine_chunks()
    found = sorted(matrices(*(c.combine_chunks() for c in table.columns)), key=lambda x: len(x[0])) if table.num_rows else []
    rows = found[-1][1] if found else np.zeros((0, 1))
    rows = rows[np.linalg.norm(rows, axis=1) > 0]
    if not len(rows):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph = CentroidGraph(unit(rows), max(1, min(total // list_size, sample // 10)))
    reach = graph.needed_reach(unit(rows), boundary, HOMES, k, recall)
    shared = spark.sparkContext.broadcast(graph)

    def dealt(frame: DataFrame, lists) -> DataFrame:
        """Rows with each of their lists."""

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size = shared.value.centroids.shape[1]
            for batch in batches:
                for ids, rows in matrices(batch.column(0), batch.column(1)):
                    kept = np.linalg.norm(rows, axis=1) > 0
                    ids, rows = ids[kept], rows[kept]
                    if rows.shape[1] == size and len(rows):
                        row, home = lists(shared.value, unit(rows))
                        vectors = pa.FixedSizeListArray.from_arrays(pa.array(rows[row].ravel()), size).cast(pa.list_(pa.float64()))
                        yield pa.RecordBatch.from_arrays([pa.array(home.astype(np.int32)), pa.array(ids[row]), vectors], ["home", *columns])

        return frame.select(columns).mapInArrow(assign, "home int, vec_id long, embedding array<double>")

    def routes(graph: CentroidGraph, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [graph.route(row, reach) for row in rows]
        return np.repeat(np.arange(len(rows)), [len(x) for x in found]), np.concatenate(found)

    postings = materialize(dealt(vectors, lambda graph, rows: graph.homes(rows, boundary, HOMES)), "posting-lists")
    # One row per list, of which there are at most a tenth of the sample.
    parts = postings.groupBy("home").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    parts = F.broadcast(materialize(parts, "posting-parts"))
    stored = postings.join(parts, "home").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))

    def search(asked: pa.Table, listed: pa.Table) -> pa.Table:
        if not asked.num_rows or not listed.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        sides = [next(matrices(t["vec_id"].combine_chunks(), t["embedding"].combine_chunks())) for t in (asked, listed)]
        results = [best_cosines(sides[0][0][at : at + 1000], sides[0][1][at : at + 1000], *sides[1], k) for at in range(0, asked.num_rows, 1000)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(x) for x in zip(*results)))))

    def found_in(frame: DataFrame, lists) -> DataFrame:
        """What queries find in their lists."""
        key = ["home", "part"]
        probes = dealt(frame, lists).join(parts, "home").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        return probes.select(*key, *columns).groupBy(*key).cogroup(stored.select(*key, *columns).groupBy(*key)).applyInArrow(search, schema)

    # Each query that takes part, once.
    asked = materialize(dealt(queries, lambda graph, rows: (np.arange(len(rows)), np.zeros(len(rows), int))).select(columns), "queries")
    best = materialize(ranked(found_in(asked, routes).distinct(), k), "nearest")
    read, lists = 1, len(graph.centroids)
    while read < lists:
        # Lists around an isolated vector may hold fewer than k others.
        full = best.groupBy("query_id").count().where(F.col("count") >= k)
        short = asked.join(full, asked["vec_id"] == full["query_id"], "left_anti")
        if short.isEmpty():
            break
        read = min(8 * read, lists)
        more = found_in(short, lambda graph, rows, most=read: graph.nearest(rows, most))
        best = materialize(ranked(best.drop("rank").unionByName(more).distinct(), k), "nearest")
    return best
