"""Publishing jobs: snapshots, backfill, CSV, full refresh, merges and sinks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from userprism.plans import features
from userprism.sinks.tables import merge_by_key, overwrite_partition, overwrite_table
from userprism.sources.exports import read_export
from tests.conftest import assert_matches_sql, duck


def test_empty_partition_overwrite_empties_only_that_day(spark, sf, scratch):
    target = os.path.join(scratch, "snap")
    purchases = read_export(spark, sf, "member_purchases")
    d1, d2 = [r[0] for r in duck(sf, "SELECT DISTINCT statdate FROM member_purchases ORDER BY 1 LIMIT 2")[1]]
    for d in (d1, d2):
        snap = features.compute_feature(purchases.where(F.col("statdate") == d), features.MEMBERSHIP)
        overwrite_partition(spark, snap, target, d)
    empty = features.compute_feature(purchases.where(F.lit(False)), features.MEMBERSHIP)
    stored = overwrite_partition(spark, empty, target, d1)
    days = {r.statdate for r in stored.collect()}
    assert days == {d2}


def test_overwrite_table_aligns_by_name(spark, sf, scratch):
    df = features.compute_feature(read_export(spark, sf, "page_visits"), features.VISIT_ACTIVITY)
    for target in (os.path.join(scratch, "t"), "userprism_test_visits"):
        overwrite_table(spark, df, target)
        back = overwrite_table(spark, df.select(*reversed(df.columns)), target)
        assert_matches_sql(back.select(*df.columns), sf, features.VISIT_ACTIVITY_FULL_SQL)
    spark.sql("DROP TABLE IF EXISTS userprism_test_visits")


def test_quarantine_and_clean_sides_rebuild_the_input(spark, data_root, scratch):
    from userprism.plans import quality

    root = os.path.join(data_root, "odd")
    target = os.path.join(scratch, "split")
    bad = quality.quarantine_invalid_views(spark, root, target)
    clean = spark.read.parquet(os.path.join(target, "side=clean"))
    views = read_export(spark, root, "product_views")
    assert bad.count() > 0 and clean.where("reason IS NOT NULL").count() == 0
    back = clean.drop("reason").unionByName(bad.drop("reason"))
    assert back.exceptAll(views).count() == 0 and views.exceptAll(back).count() == 0
