"""Vector searches against brute force, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

from userprism.llm.exact_search import search_products
from userprism.llm.near_search import search_nearest


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors of several lengths, with ties, and rows that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(8, 12))
    made = [(centres[i % 8] + 0.4 * rng.normal(size=12)) * rng.choice([0.1, 1, 1, 5]) for i in range(1500)]
    made += [made[3]] * 20
    good = [(i, v.tolist()) for i, v in enumerate(made)]
    bad = [None, [], [1.0] * 11 + [None], [1.0] * 11 + [float("nan")], [float("inf")] * 12]
    return good, good + [(5000 + i, v) for i, v in enumerate(bad)]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0.0) for i, v in rows], "vec_id long, embedding array<double>, score double").repartition(3)


def test_repeated_query_rows_take_no_places(spark):
    rng = np.random.default_rng(5)
    made = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 6)))]
    frame = vectors(spark, made + made[:1] * 15)
    rows = search_products(frame, frame.where("vec_id = 0"), k=10).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 11)) and 0 not in {r.vec_id for r in rows}


@pytest.mark.parametrize("block", [8192, 20])
def test_largest_products(spark, rows, block):
    good, every = rows
    frame = vectors(spark, every)
    got = {}
    for r in search_products(frame, frame.where("vec_id % 50 = 0"), k=7, block=block).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    matrix = np.floor(1024 * np.array([v for _, v in good])).astype(int)
    assert sorted(got) == list(range(0, len(good), 50))
    for query, found in got.items():
        scores = matrix @ matrix[query]
        order = [i for i in np.lexsort((np.arange(len(good)), -scores)) if i != query][:7]
        assert sorted(found) == [(n + 1, i, scores[i]) for n, i in enumerate(order)]


def test_nearest_vectors(spark, rows):
    good, every = rows
    frame = vectors(spark, [*every, (9000, [0.0] * 12)])
    got = {}
    for r in search_nearest(frame, frame.where("vec_id % 50 = 0"), k=5, list_size=40, part=100).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    matrix = np.array([v for _, v in good])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query, found in got.items():
        scores = matrix @ matrix[query]
        best = [i for i in np.lexsort((np.arange(len(good)), -scores.round(12))) if i != query][:5]
        hits += len({i for _, i, _ in found} & set(best))
        assert all(s == pytest.approx(scores[i], abs=1e-12) for _, i, s in found)
    assert len(got) == len(range(0, len(good), 50)) and hits >= 0.9 * 5 * len(got)
    copies = [3, *range(1500, 1520)]
    assert 1500 in got and [i for _, i, _ in sorted(got[1500])] == copies[:1] + copies[2:6]


def test_isolated_vectors_find_k_neighbours(spark):
    rng = np.random.default_rng(6)
    crowd = [(rng.normal(size=12) * 0.1 + 1).tolist() for _ in range(1500)]
    lonely = [v.tolist() for v in rng.normal(size=(15, 12)) for _ in range(2)]
    frame = vectors(spark, list(enumerate(crowd + lonely)))
    found = search_nearest(frame, frame.where("vec_id >= 1500"), k=5, list_size=5).groupBy("query_id").count().collect()
    assert sorted((r.query_id, r["count"]) for r in found) == [(i, 5) for i in range(1500, 1530)]


def test_few_or_no_vectors(spark):
    two = vectors(spark, [(0, [1.0, 2.0]), (50, [2.0, 1.0])])
    for search in (search_products, search_nearest):
        assert sorted((r.query_id, r.vec_id) for r in search(two, two).collect()) == [(0, 50), (50, 0)]
        assert search(two.limit(0), two.limit(0)).count() == 0
