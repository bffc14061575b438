"""Related products equal an all-pairs count in SQL, however owners split light/heavy."""

from __future__ import annotations

import os

import pytest

from userprism.plans import products
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("max_products", [2, 5, 50, 100000])
def test_related_products_matches_all_pairs(spark, data_root, folder, max_products):
    root = os.path.join(data_root, folder)
    df = products.related_products(spark, root, max_products_per_user=max_products)
    assert_matches_sql(df, root, products.RELATED_PRODUCTS_SQL)


def test_heavy_owner_ties_expand_to_every_item(spark):
    from userprism.operators.coviews import top_co_occurring

    # Made-up holdings: one heavy owner h with items 0..19, light owners on a few items.
    rows = [("t", "h", f"i{n}") for n in range(20)]
    rows += [("t", "u1", "i0"), ("t", "u1", "i1"), ("t", "u2", "i0"), ("t", "u2", "i1"), ("t", "u3", "x")]
    df = spark.createDataFrame(rows, "t string, o string, i string")
    got = {(r.i, r.related_i): (r.co, r.rank) for r in top_co_occurring(df, "t", "o", "i", 5, 3).collect()}
    assert got[("i0", "i1")] == (3, 1)
    assert got[("i0", "i7")] == (1, 2)
    assert sum(1 for (p, _) in got if p == "i0") == 19
    assert not any("x" in pair for pair in got)
