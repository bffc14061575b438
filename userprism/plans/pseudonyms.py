"""Copies of the raw exports for analysts, with tokens in place of users."""

from __future__ import annotations

import hashlib
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from userprism.session import scratch_path
from userprism.sinks.tables import overwrite_table
from userprism.sources.exports import RAW_TABLES, export_path, read_export

PERSONAL_COLUMNS = {
    "app_users": ("phone", "phone_bak", "wx_nickname", "wx_name", "wx_account", "wx_email"),
    "exercise_answers": ("content",),
}


def user_token(secret: str, tenant: str = "app_id", user: str = "user_id") -> Column:
    """HMAC-SHA256 of tenant and user under ``secret``, in hex; null for a null user.

    The tenant's length comes first, so that different pairs never read alike.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    tenant_text = F.coalesce(F.col(tenant), F.lit(""))
    length = F.coalesce(F.length(tenant), F.lit(-1)).cast("string")
    pair = F.encode(F.concat(length, F.lit(":"), tenant_text, F.col(user)), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, pair), 256))), 256)


def pseudonymise(rows: DataFrame, table: str, secret: str) -> DataFrame:
    """An export's rows with ``user_token`` in the user's place and personal columns emptied."""
    user = "answer_user_id" if table == "exercise_answers" else "user_id"
    hidden = PERSONAL_COLUMNS.get(table, ())
    return rows.select(*[
        user_token(secret, user=user).alias("user_token") if c == user
        else F.lit(None).cast(rows.schema[c].dataType).alias(c) if c in hidden
        else F.col(c)
        for c in rows.columns
    ])


def pseudonymised_exports(
    spark: SparkSession, root: str, secret: str | None = None, target_root: str | None = None
) -> DataFrame:
    """Publish a copy of every export without direct personal data below ``target_root``.

    Equal users of a tenant get equal tokens in all tables, so copies still join. The same
    ``secret`` gives the same tokens again; without one, a random secret is used once and
    forgotten. Spark's plans and event logs show a key derived from the secret: guard them
    like the secret itself.

    Returns one row per token with its tenant and its number of rows in each copy.
    """
    secret = secrets.token_hex(32) if secret is None else secret
    target_root = target_root or scratch_path(spark, "pseudonymised")
    copies = []
    for table in RAW_TABLES:
        copy = pseudonymise(read_export(spark, root, table), table, secret)
        stored = overwrite_table(spark, copy, export_path(target_root, table))
        copies.append(stored.where("user_token is not null").select("user_token", "app_id", F.lit(table).alias("_table")))
    return reduce(DataFrame.unionByName, copies).groupBy("user_token", "app_id").agg(
        *[F.count_if(F.col("_table") == table).alias(table) for table in RAW_TABLES]
    )
