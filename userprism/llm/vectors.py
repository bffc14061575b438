"""Vector columns as numpy matrices, and the best matches of each query."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors (as doubles) of each dimension; rows that are null, empty or not finite are left out."""
    sizes = pc.list_value_length(vectors).fill_null(0).to_numpy(zero_copy_only=False)
    named = ids.is_valid().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[named & (sizes > 0)]).tolist():
        rows = pa.array(np.flatnonzero(named & (sizes == size)))
        values = vectors.take(rows).flatten().cast(pa.float64()).fill_null(np.nan)
        matrix = values.to_numpy(zero_copy_only=False).reshape(-1, size)
        finite = np.isfinite(matrix).all(1)
        if finite.any():
            yield ids.take(rows).to_numpy(zero_copy_only=False)[finite], matrix[finite]


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores, query))
    owner = query[order]
    first = np.searchsorted(owner, owner)
    return order[np.arange(len(order)) - first < k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: each query's ``k`` highest of what the tasks found."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select("query_id", "rank", "vec_id", "score")
