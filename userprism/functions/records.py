"""User keys and the compact JSON records held in history lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def user_key(tenant: Column | str = "app_id", user: Column | str = "user_id") -> Column:
    """Published ``id``: tenant and user joined with ``|``; null parts are skipped.

    Different keys can share an ``id`` (``(a, null)`` and ``(null, a)``), so jobs group
    on the two columns and only derive ``id`` for output.
    """
    return F.concat_ws("|", tenant, user)


def item_record(tm: Column, item: Column) -> Column:
    """``{"tm":"<ms>","pid":"<item>"}``; the ``pid`` key is left out when item is null."""
    return F.to_json(F.struct(tm.cast("string").alias("tm"), item.alias("pid")))


def purchase_record(price: Column, tm: Column, product: Column, order: Column) -> Column:
    """``{"price":..,"tm":..,"pid":..,"oid":..}``, every value as text, null keys left out."""
    return F.to_json(
        F.struct(
            price.cast("string").alias("price"),
            tm.cast("string").alias("tm"),
            product.alias("pid"),
            order.alias("oid"),
        )
    )
