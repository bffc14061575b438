"""Row filters for incremental refreshes and reports.

Cutoffs compare parsed moments, never text, and an invalid time never qualifies.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userprism.functions.orders import is_paid
from userprism.functions.times import MS_PER_DAY, epoch_ms, parse_cutoff_ms

Cutoff = str | _dt.datetime | _dt.date


def year_at_least(time_col: str, year: int) -> Column:
    """Cheap necessary condition for a valid time in ``year`` or later: after the
    leading white space the parser skips, the text starts with a year >= ``year``.

    It is checked before the full parse, so rows from earlier years (most of a long
    history) never reach the regular expression. Non-digit text passes and is left
    to the parse.
    """
    lead = F.expr(f"substring(TRIM(LEADING ' \\t\\n\\u000B\\u000C\\r' FROM `{time_col}`), 1, 4)")
    return lead >= F.lit(f"{year:04d}")


def _after(time_col: str, cut_ms: int) -> Column:
    year = _dt.datetime.fromtimestamp(cut_ms / 1000, _dt.timezone.utc).year
    return F.coalesce(year_at_least(time_col, year) & (epoch_ms(time_col) > F.lit(cut_ms)), F.lit(False))


def changed_since(since: Cutoff, updated: str = "updated_at", created: str = "created_at") -> Column:
    """True when ``updated`` or ``created`` is a valid moment strictly after ``since``."""
    cut = parse_cutoff_ms(since)
    return _after(updated, cut) | _after(created, cut)


def filter_changed_since(
    df: DataFrame, since: Cutoff, updated: str = "updated_at", created: str = "created_at"
) -> DataFrame:
    """Rows created or updated strictly after the cutoff."""
    return df.where(changed_since(since, updated, created))


def filter_occurred_since(df: DataFrame, time_col: str, since: Cutoff) -> DataFrame:
    """Rows whose single event time is a valid moment strictly after the cutoff."""
    return df.where(_after(time_col, parse_cutoff_ms(since)))


def recent_days_range(as_of: _dt.date | str, days: int) -> tuple[int, int]:
    """Half-open epoch-ms range of the ``days`` calendar days ending on ``as_of``."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of.strip()[:10])
    end = parse_cutoff_ms(as_of) + MS_PER_DAY
    return end - days * MS_PER_DAY, end


def filter_recent_days(
    df: DataFrame, time_col: str, as_of: _dt.date | str, days: int = 180
) -> DataFrame:
    """Rows whose valid time falls on one of the ``days`` UTC dates ending on ``as_of``
    (ages 0 to ``days - 1``). Written as a moment range rather than ``datediff`` so the
    bounds are plain comparisons."""
    lo, hi = recent_days_range(as_of, days)
    ms = epoch_ms(time_col)
    first_year = _dt.datetime.fromtimestamp(lo / 1000, _dt.timezone.utc).year
    return df.where(year_at_least(time_col, first_year) & (ms >= F.lit(lo)) & (ms < F.lit(hi)))


def since_yesterday(as_of: _dt.date | str) -> _dt.datetime:
    """The default incremental cutoff: 00:00:00 UTC on the day before ``as_of``."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of.strip()[:10])
    d = as_of - _dt.timedelta(days=1)
    return _dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc)


def filter_since_yesterday(
    df: DataFrame, as_of: _dt.date | str, updated: str = "updated_at", created: str = "created_at"
) -> DataFrame:
    """Rows changed after the start of the day before ``as_of``."""
    return filter_changed_since(df, since_yesterday(as_of), updated, created)


def filter_paid_orders(orders: DataFrame) -> DataFrame:
    """Orders that satisfy the paid rule, all columns unchanged, repeats kept."""
    return orders.where(is_paid())


def rows_of_keys(df: DataFrame, wanted: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``wanted``; null key parts match each other."""
    named = wanted.select(*[F.col(k).alias(f"_wanted_{k}") for k in keys]).distinct()
    return df.join(named, [F.col(k).eqNullSafe(F.col(f"_wanted_{k}")) for k in keys], "left_semi")
