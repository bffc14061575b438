"""Scratch storage, lineage cuts and scale settings."""

from __future__ import annotations

from userprism import session


def test_scratch_paths_live_below_the_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    a, b = session.scratch_path(spark, "x"), session.scratch_path(spark, "x")
    assert a.startswith(root + "/userprism/") and a != b
    assert spark.sparkContext.getCheckpointDir() is not None


def test_materialize_and_cut_lineage_keep_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    for cut in (session.materialize(df, "t"), session.cut_lineage(df)):
        assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))


def test_scale_settings_size_shuffles_by_input():
    small = session.scale_settings(1 << 30)
    huge = session.scale_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert huge["spark.sql.shuffle.partitions"] == "200000"
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
