"""Per-user aggregate expressions.

Each function returns an aggregate ``Column`` for ``groupBy(...).agg(...)``; all of
them support partial (map-side) aggregation. A ``mask`` restricts an aggregate to the
rows where it is true, which lets several features share one grouped pass over a
tagged union of sources.

History lists are sorted by numeric time and then by their other fields, nulls
first, so results do not depend on row arrival order; duplicates are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from userprism.functions.records import item_record, purchase_record
from userprism.functions.times import format_utc_seconds


def _masked(value: Column, mask: Column | None) -> Column:
    return value if mask is None else F.when(mask, value)


def latest_value(rank_ms: Column, value: Column, mask: Column | None = None) -> Column:
    """The value on the row with the greatest time rank; ties go to the greatest value,
    a null value ranking lowest. The chosen value itself may be null."""
    return F.max_by(value, _masked(F.struct(rank_ms, value), mask))


def sorted_rows(row: Column, mask: Column | None = None) -> Column:
    """Every row's struct, sorted by its fields, nulls first, duplicates kept."""
    return F.sort_array(F.collect_list(_masked(row, mask)))


def event_times(ms: Column, mask: Column | None = None) -> Column:
    """Every row's time, ascending, duplicates kept."""
    return F.sort_array(F.collect_list(_masked(ms, mask)))


def item_history(ms: Column, item: Column, mask: Column | None = None) -> Column:
    """One ``{"tm","pid"}`` record per row, sorted by time then item, nulls first."""
    pairs = F.sort_array(
        F.collect_list(_masked(F.struct(ms.alias("tm"), item.alias("pid")), mask))
    )
    return F.transform(pairs, lambda r: item_record(r["tm"], r["pid"]))


def paid_times(paid: Column, ms: Column, mask: Column | None = None) -> Column:
    """Times of paid rows as digit text, ascending; empty when none is paid."""
    keep = paid if mask is None else (mask & paid)
    return F.transform(
        F.sort_array(F.collect_list(F.when(keep, ms))), lambda t: t.cast("string")
    )


def bought_products(
    paid: Column,
    ms: Column,
    order_id: Column,
    product_id: Column,
    price_truncated: Column,
    mask: Column | None = None,
) -> Column:
    """One purchase record per paid row, sorted by time, order, product and price."""
    keep = paid if mask is None else (mask & paid)
    rows = F.sort_array(
        F.collect_list(
            F.when(
                keep,
                F.struct(
                    ms.alias("tm"),
                    order_id.alias("oid"),
                    product_id.alias("pid"),
                    price_truncated.alias("price"),
                ),
            )
        )
    )
    return F.transform(
        rows, lambda r: purchase_record(r["price"], r["tm"], r["pid"], r["oid"])
    )


def latest_time_text(valid_ms: Column, mask: Column | None = None) -> Column:
    """Latest valid time as ``yyyy-MM-dd HH:mm:ss`` (UTC), null when none is valid."""
    return format_utc_seconds(F.max(_masked(valid_ms, mask)))


def latest_epoch_ms(valid_ms: Column, mask: Column | None = None) -> Column:
    """Latest valid time in epoch ms, null when none is valid."""
    return F.max(_masked(valid_ms, mask))


def total_amount(price: Column, mask: Column | None = None) -> Column:
    """Exact sum of numeric prices, as double; null when none is numeric."""
    return F.sum(_masked(price, mask)).cast("double")


def priced_count(price: Column, mask: Column | None = None) -> Column:
    """Number of rows with a numeric price."""
    return F.count(_masked(price, mask))
