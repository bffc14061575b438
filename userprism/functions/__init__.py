"""Column -> Column helpers: time text, JSON records, keys, prices and the paid rule."""

from userprism.functions.orders import is_paid, numeric_price, truncated_price
from userprism.functions.records import item_record, purchase_record, user_key
from userprism.functions.text import MISSING_MARKERS, clean_sentinel
from userprism.functions.times import (
    epoch_ms,
    epoch_ms_or_zero,
    format_utc_seconds,
    parse_cutoff_ms,
    time_moment,
    time_text_class,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "MISSING_MARKERS",
    "clean_sentinel",
    "epoch_ms",
    "epoch_ms_or_zero",
    "format_utc_seconds",
    "is_paid",
    "item_record",
    "numeric_price",
    "parse_cutoff_ms",
    "purchase_record",
    "time_moment",
    "time_text_class",
    "truncated_price",
    "user_key",
    "utc_date",
    "utc_hour_start",
]
