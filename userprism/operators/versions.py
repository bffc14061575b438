"""Current and first versions of re-delivered records.

Exports re-deliver rows unchanged and send changed records again with a later
``updated_at``. A version order is a list of columns compared left to right, greatest
wins, nulls lowest; every remaining column breaks leftover ties so the choice never
depends on arrival order (exact duplicates are then interchangeable).

The pick is one grouped ``max``/``min`` over a struct of (order columns, whole row):
partial aggregation keeps one candidate per key per map task before the shuffle, so
a record re-delivered many times costs no more than one row on the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_row(df: DataFrame, order: Sequence[Column]) -> Column:
    """A struct of the order columns followed by the whole row, for ``max``/``min``."""
    keys = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    row = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
    return F.struct(*keys, row)


def latest_version(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest row by ``order`` (then by all columns)."""
    best = df.groupBy(*key).agg(F.max(ordered_row(df, order)).alias("_best"))
    return best.select(*[F.col("_best._row")[c].alias(c) for c in df.columns])


def first_and_latest_version(
    df: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Per key, struct columns ``first`` and ``latest`` holding the least and greatest
    rows by ``order``, from one grouped pass."""
    ordered = ordered_row(df, order)
    agg = df.groupBy(*key).agg(F.min(ordered).alias("_first"), F.max(ordered).alias("_latest"))
    return agg.select(
        *key, F.col("_first._row").alias("first"), F.col("_latest._row").alias("latest")
    )
