"""Text cleaning of exported attribute columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exporter writes these two texts for a missing value (exact, case-sensitive).
MISSING_MARKERS: tuple[str, ...] = ("NULL", "0000-00-00 00:00:00")


def clean_sentinel(c: Column | str) -> Column:
    """Exactly ``NULL`` or ``0000-00-00 00:00:00`` becomes ``''``; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(*MISSING_MARKERS), F.lit("")).otherwise(c)
