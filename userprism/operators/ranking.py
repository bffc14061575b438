"""Top-k per group with ties kept.

``rank = 1 + number of rows in the group with a strictly greater value``; rows with
``rank <= k`` are kept, so ties at the boundary can return more than ``k`` rows.
Spark plans the ``rank() <= k`` filter as a partial group limit before the shuffle,
so a very large group (one tenant holding a third of the rows) only sends about
``k`` candidates per map task to the task that ranks it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows of each group whose competition rank by ``value`` (descending) is at most k."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)
