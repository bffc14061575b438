"""Order codes and prices.

An order is paid when ``order_state`` is 1 and either ``settle_status`` is 2, or
``use_collection`` is 0 and (``goods_type`` is not 1 or ``ship_state`` is at most 0).
A null code reads as 0, so orders with missing codes are judged, not dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _code(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def is_paid(
    order_state: str = "order_state",
    settle_status: str = "settle_status",
    use_collection: str = "use_collection",
    goods_type: str = "goods_type",
    ship_state: str = "ship_state",
) -> Column:
    """The paid rule as a non-null boolean column."""
    return (_code(order_state) == 1) & (
        (_code(settle_status) == 2)
        | ((_code(use_collection) == 0) & ((_code(goods_type) != 1) | (_code(ship_state) <= 0)))
    )


def numeric_price(c: Column | str = "price") -> Column:
    """Exact decimal(38,6) of a blank-trimmed decimal numeral (sign, fraction and
    exponent allowed); null for anything else (``NULL``, empty, ``N/A``, null)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(c).try_cast("decimal(38,6)")


def truncated_price(c: Column | str = "price") -> Column:
    """The numeric price truncated toward zero as a long, 0 when missing."""
    return F.coalesce(numeric_price(c).cast("bigint"), F.lit(0).cast("bigint"))
