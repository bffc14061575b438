"""Table-level forms of the column helpers: ``(table, columns) -> table``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userprism.functions.records import item_record, user_key
from userprism.functions.text import clean_sentinel
from userprism.functions.times import epoch_ms, epoch_ms_or_zero


def _replace(df: DataFrame, columns: Sequence[str], fn) -> DataFrame:
    wanted = set(columns)
    return df.select(*[fn(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def times_to_epoch_ms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Time-text columns replaced by epoch ms; invalid or null text gives 0."""
    return _replace(df, columns, epoch_ms_or_zero)


def times_to_epoch_ms_or_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Time-text columns replaced by epoch ms; invalid or null text gives null."""
    return _replace(df, columns, epoch_ms)


def clean_sentinel_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exporter markers in the given text columns replaced by empty text."""
    return _replace(df, columns, clean_sentinel)


def with_user_key(df: DataFrame, tenant: str = "app_id", user: str = "user_id") -> DataFrame:
    """The table plus its published ``id``."""
    return df.withColumn("id", user_key(tenant, user))


def with_birth_date_parts(df: DataFrame, column: str = "birth") -> DataFrame:
    """The table plus ``birth_year``, ``birth_month`` and ``birth_day`` of a real
    ``yyyy-MM-dd`` date (null otherwise)."""
    d = F.try_to_date(F.col(column), "yyyy-MM-dd")
    return df.select(
        "*", F.year(d).alias("birth_year"), F.month(d).alias("birth_month"), F.dayofmonth(d).alias("birth_day")
    )


def with_item_record(df: DataFrame, time_col: str, item_col: str, out: str = "record") -> DataFrame:
    """The table plus one compact ``{"tm","pid"}`` JSON record per row."""
    return df.withColumn(out, item_record(epoch_ms_or_zero(time_col), F.col(item_col)))
