"""Time text as exported, parsed into moments.

A time text is valid when, after optional leading blanks, it starts with
``y-M-d H:m:s`` (a four-digit year, one- or two-digit fields) naming a real calendar
moment. A fraction or any other trailing text is ignored and the moment is read in
UTC, whatever the session time zone. Every other text (date only, impossible dates,
the exporter's markers, empty text) and null is invalid.

The moment is parsed with an explicit ``+0000`` offset, so results never depend on
``spark.sql.session.timeZone``; dates and hours are derived from epoch arithmetic for
the same reason.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from userprism.functions.text import MISSING_MARKERS

# Leading blanks, then year-month-day hour:minute:second with 1-2 digit fields.
TIME_PREFIX_PATTERN = r"^\s*(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})"

MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_moment(c: Column | str) -> Column:
    """The valid moment of a time text as a timestamp, else null."""
    prefix = F.regexp_extract(_col(c), TIME_PREFIX_PATTERN, 1)
    return F.try_to_timestamp(F.concat(prefix, F.lit(" +0000")), F.lit("yyyy-M-d H:m:s Z"))


def epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds (whole seconds) of a valid time text, else null."""
    return F.unix_millis(time_moment(c))


def epoch_ms_or_zero(c: Column | str) -> Column:
    """Epoch milliseconds of a valid time text, else 0."""
    return F.coalesce(epoch_ms(c), F.lit(0).cast("bigint"))


def utc_date(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_start(ms: Column | str) -> Column:
    """Timestamp of the start of the UTC hour holding an epoch-millisecond value."""
    return F.timestamp_seconds(F.floor(_col(ms) / F.lit(3_600_000)) * F.lit(3600))


def format_utc_seconds(ms: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an epoch-millisecond value, in UTC."""
    ms = _col(ms)
    sec_of_day = F.pmod(F.floor(ms / F.lit(1000)), F.lit(86_400))
    return F.when(
        ms.isNotNull(),
        F.format_string(
            "%s %02d:%02d:%02d",
            utc_date(ms).cast("string"),
            (sec_of_day / 3600).cast("int"),
            (F.pmod(sec_of_day, F.lit(3600)) / 60).cast("int"),
            F.pmod(sec_of_day, F.lit(60)).cast("int"),
        ),
    )


def time_text_class(c: Column | str) -> Column:
    """Classify a time text: ``null``, ``empty``, ``marker``, ``valid`` or ``malformed``."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c == F.lit(""), F.lit("empty"))
        .when(c.isin(*MISSING_MARKERS), F.lit("marker"))
        .when(time_moment(c).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("malformed"))
    )


def parse_cutoff_ms(value: str | _dt.datetime | _dt.date) -> int:
    """Epoch milliseconds of a cutoff given as UTC text, datetime or date."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.strip())
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(value.timestamp()) * 1000
    return int(_dt.datetime(value.year, value.month, value.day, tzinfo=_dt.timezone.utc).timestamp()) * 1000


def duckdb_epoch_ms(expr: str) -> str:
    """DuckDB expression equal to ``epoch_ms`` for expected-result SQL used in tests."""
    return (
        "epoch_ms(try_strptime(regexp_extract(" + expr + ", "
        "'^\\s*(\\d{4}-\\d{1,2}-\\d{1,2} \\d{1,2}:\\d{1,2}:\\d{1,2})', 1), "
        "'%Y-%m-%d %H:%M:%S'))"
    )
