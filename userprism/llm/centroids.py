"""Clusters around centroids, found mostly on compressed vectors.

Beside every vector lies its approximation: the number of a cell for each dimension.
For a set of centroids, two small tables give the least and the greatest squared distance
between a cell and each centroid; their sums over all dimensions bound the distance of the
vector. Where one centroid's upper bound is below all others' lower bounds, the nearest is
known. A new round reads the approximations only, and fetches the vectors that are
undecided or change their cluster; these alone change the sums of the clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userprism.session import materialize

# Larger integers would overflow squared distances; components beyond count as this.
LARGEST = 1 << 26
SLICE = 4096


def integer_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: floor of ``scale`` times each component, for vectors of ``size`` finite components."""
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))).cast("int"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where((F.size("embedding") == size) & finite).select("vec_id", whole.alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists or byte strings, none null, as a matrix."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


class Cells:
    """Cells of each dimension, cut at quantiles of sample vectors."""

    def __init__(self, sample: np.ndarray, bits: int):
        shares = np.linspace(0, 1, (1 << bits) + 1)
        self.cuts = np.quantile(sample, shares, axis=0, method="lower").T.astype(np.int64)
        self.cuts[:, -1] += 1

    def encode(self, vectors: np.ndarray) -> pa.Array:
        """Each vector's cells as bytes; null for one outside the sample's range."""
        cells = np.stack([np.searchsorted(cuts, x, side="right") - 1 for cuts, x in zip(self.cuts, vectors.T)], 1)
        inside = ((vectors >= self.cuts[:, 0]) & (vectors < self.cuts[:, -1])).all(1)
        return pa.array([row.tobytes() if ok else None for row, ok in zip(cells.astype(np.uint8), inside)], pa.binary())

    def decide(self, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Each vector's nearest centroid, or -1 where the distance intervals overlap.

        Distances are taken less the vector's own squared length, seen from the middle of the
        centroids: that part is the same for all of them and would only widen the intervals.
        """
        middle = centroids.sum(0) // len(centroids)
        least, most = (np.zeros((len(centroids), len(cells)), np.int64) for _ in range(2))
        for d, cuts in enumerate(self.cuts - middle[:, None]):
            c = centroids[:, d, None] - middle[d]
            ends = c**2 - 2 * c * cuts[:-1], c**2 - 2 * c * (cuts[1:] - 1)
            least += np.minimum(*ends)[:, cells[:, d]]
            most += np.maximum(*ends)[:, cells[:, d]]
        first = most.argmin(0)
        rivals = least.copy()
        rivals[first, np.arange(len(cells))] = np.iinfo(np.int64).max
        return np.where(most.min(0) < rivals.min(0), first, -1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, ties to the smaller number, and the squared distance."""
    distances = np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)
    return distances.argmin(1), distances.min(1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, SLICE) for batch in batches for i in range(0, batch.num_rows, SLICE))


def may_move(stored: DataFrame, cells: Cells, old: np.ndarray, new: np.ndarray) -> DataFrame:
    """Keys of vectors whose nearest centroid changes from ``old`` to ``new`` or isn't known, by their cells alone."""

    def undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            keys, codes = batch.columns
            known = codes.drop_null()
            before, after = (cells.decide(matrix(known), c) for c in (old, new)) if len(known) else (np.zeros(0), np.zeros(0))
            fetch = np.ones(len(codes), bool)
            fetch[codes.is_valid().to_numpy(zero_copy_only=False)] = (before < 0) | (after < 0) | (before != after)
            yield pa.RecordBatch.from_arrays([keys.filter(pa.array(fetch))], ["key"])

    return stored.select("key", "cells").mapInArrow(undecided, "key long").distinct()


def cluster_changes(fetched: DataFrame, old: np.ndarray | None, new: np.ndarray) -> np.ndarray:
    """What the vectors add to each cluster's componentwise sum and, last, its count when ``new`` follows ``old``."""
    shape = (len(new), new.shape[1] + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = np.zeros(shape, np.int64)
        for batch in _slices(batches):
            vectors = matrix(batch.column(0))
            counted = np.column_stack([vectors, np.ones(len(vectors), np.int64)])
            np.add.at(change, nearest(vectors, new)[0], counted)
            if old is not None:
                np.subtract.at(change, nearest(vectors, old)[0], counted)
        places = np.flatnonzero(change)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(change.ravel()[places])], ["place", "change"])

    parts = fetched.select("vector").mapInArrow(add_up, "place long, change long")
    total = np.zeros(shape, np.int64)
    for row in parts.groupBy("place").agg(F.sum("change").alias("change")).collect():
        total.ravel()[row["place"]] = row["change"]
    return total


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1, bits: int = 6, sample: int = 4096
) -> DataFrame:
    """Exact clusters of ``vectors`` (``vec_id``, ``embedding``) after some rounds of moving centroids.

    Components become integers (``integer_vectors``); vectors of another length, or with a
    null or infinite component, are left out. The first centroids are the vectors with the
    smallest hashes of ``seed`` and id. Each round takes every vector to its nearest centroid
    and moves that to the floor of its vectors' mean; an empty one stays.

    ``bits`` sets the number of cells for each dimension, and ``sample`` how many vectors they
    are cut by; neither changes the result. Repeated rows count each. Returns ``vec_id``,
    ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``.
    """
    spark = vectors.sparkSession
    whole = materialize(integer_vectors(vectors, size, scale), "integer-vectors")
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(by_hash.asc_nulls_last(), "vector").limit(max(clusters, sample)).select("vector").collect()
    if not first:
        return whole.select("vec_id", *[F.lit(0).cast(t).alias(c) for c, t in (("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"))], F.col("vector").alias("centroid"))
    drawn = np.array([row["vector"] for row in first], np.int64)
    cells = Cells(drawn, bits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, cells.encode(matrix(batch.column(2)))], ["vec_id", "key", "vector", "cells"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    keyed = whole.select("vec_id", F.xxhash64("vector").alias("key"), "vector")
    stored = materialize(keyed.mapInArrow(encode, f"vec_id {kind}, key long, vector array<int>, cells binary"), "vector-cells")

    old, new, totals = None, drawn[:clusters], 0
    for _ in range(rounds):
        fetched = stored if old is None else stored.join(may_move(stored, cells, old, new), "key", "left_semi")
        totals = totals + cluster_changes(fetched, old, new)
        counts = totals[:, -1:]
        old, new = new, np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), new)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            cluster, distance = nearest(matrix(batch.column(1)), new)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = materialize(stored.select("vec_id", "vector").mapInArrow(place, f"vec_id {kind}, cluster int, distance long"), "clusters")
    sums = {row["cluster"]: row["s"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    centres = [(c, sums[c], sum(sums.values()), new[c].tolist()) for c in sorted(sums)]
    known = spark.createDataFrame(centres, "cluster int, cluster_inertia long, inertia long, centroid array<int>")
    return placed.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
