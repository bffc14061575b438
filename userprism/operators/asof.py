"""As-of join: each row takes the latest event of its key at or before its own time.

A window over a whole key would put every event of a popular key into one task. The
search runs in two steps instead: within each day of a key, then over one summary row
for each day, so no task holds more than a key's busiest day or its list of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from userprism.functions.times import MS_PER_DAY


def last_event_before(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], ms: str, values: Sequence[str]
) -> DataFrame:
    """``rows`` with a struct column ``last`` holding ``ms`` and ``values`` of the latest
    event with equal ``keys`` at or before the row's own ``ms``.

    Among events of the same moment the greatest values win, nulls lowest. ``last`` is null
    when there is no such event, or when a key or the row's time is null.
    """
    wanted = events.join(rows.select(*keys), list(keys), "left_semi").where(F.col(ms).isNotNull())
    seen = wanted.select(*keys, ms, F.struct(ms, *values).alias("_event"))
    asked = rows.select(*keys, ms, F.struct(*rows.columns).alias("_row"))
    both = asked.unionByName(seen, allowMissingColumns=True).withColumn("_day", F.floor(F.col(ms) / MS_PER_DAY))

    # The default frame takes in every event of the same moment.
    in_day = Window.partitionBy(*keys, "_day").orderBy(ms)
    within = both.withColumns({
        "_today": F.max("_event").over(in_day),
        "_closes": F.lead(F.lit(True)).over(in_day).isNull(),
    }).where(F.col("_row").isNotNull() | F.col("_closes"))

    days = Window.partitionBy(*keys).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    earlier = F.max(F.when(F.col("_closes"), F.col("_today"))).over(days)
    found = within.withColumn("_earlier", earlier).where(F.col("_row").isNotNull())
    return found.select("_row.*", F.when(F.col(ms).isNotNull(), F.coalesce("_today", "_earlier")).alias("last"))


def totals_before(
    rows: DataFrame, events: DataFrame, keys: Sequence[str], ms: str, sums: Sequence[str], latest: Sequence[str] = ()
) -> DataFrame:
    """``rows`` with the sum of each column of ``sums`` and the greatest value of each of
    ``latest`` over the events with equal ``keys`` strictly before the row's own ``ms``.

    Sums are 0 and greatest values null without such events. Null keys match each other;
    leave them out of ``events`` where they shouldn't.
    """
    found = {**{c: F.sum for c in sums}, **{c: F.max for c in latest}}
    asked = rows.select(*keys, ms, F.struct(*rows.columns).alias("_row"))
    both = asked.unionByName(events.select(*keys, ms, *found), allowMissingColumns=True)
    both = both.withColumn("_day", F.floor(F.col(ms) / MS_PER_DAY))

    in_day = Window.partitionBy(*keys, "_day").orderBy(ms)
    earlier_today = in_day.rangeBetween(Window.unboundedPreceding, -1)
    closes = F.lead(F.lit(True)).over(in_day).isNull()
    # Only asked rows and the last of each day need totals; the others stay out of the next shuffle.
    within = both.withColumns({
        **{f"_today_{c}": F.when(F.col("_row").isNotNull(), total(c).over(earlier_today)) for c, total in found.items()},
        **{f"_all_{c}": F.when(closes, total(c).over(in_day)) for c, total in found.items()},
        "_closes": closes,
    }).where(F.col("_row").isNotNull() | F.col("_closes"))

    earlier_days = Window.partitionBy(*keys).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    before = within.withColumns({f"_days_{c}": total(f"_all_{c}").over(earlier_days) for c, total in found.items()})
    before = before.where(F.col("_row").isNotNull())
    none = F.lit(0).cast("bigint")
    return before.select(
        "_row.*",
        *[(F.coalesce(f"_today_{c}", none) + F.coalesce(f"_days_{c}", none)).alias(c) for c in sums],
        *[F.coalesce(f"_today_{c}", f"_days_{c}").alias(c) for c in latest],
    )
