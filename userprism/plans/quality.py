"""Data-quality reports over the raw exports: time-text validity, late arrival,
re-deliveries, and a clean/quarantine split of the product view log.

Each report scans every export once; per-export results are tiny and are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userprism.functions.times import duckdb_epoch_ms as _ms
from userprism.functions.times import epoch_ms, time_text_class, utc_date
from userprism.session import scratch_path
from userprism.sources.exports import ACTIVITY_TABLES, EXPORT_SCHEMAS, RAW_TABLES, read_export

TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    t: ("visited_at",) if t in ("product_views", "page_visits") else ("created_at", "updated_at")
    for t in RAW_TABLES
}
EVENT_TIME: dict[str, str] = {t: ACTIVITY_TABLES.get(t, ("user_id", "created_at"))[1] for t in RAW_TABLES}
RECORD_KEY: dict[str, str | None] = {
    t: ("order_id" if t == "shop_orders" else "id" if "id" in EXPORT_SCHEMAS[t].names else None)
    for t in RAW_TABLES
}
CLASSES = ("null", "empty", "marker", "malformed", "valid")


def _time_quality(df: DataFrame, table: str) -> DataFrame:
    cols = TIME_COLUMNS[table]
    classified = df.select(*[time_text_class(c).alias(c) for c in cols])
    aggs = [F.count("*").alias("total_rows")] + [
        F.count(F.when(F.col(c) == k, 1)).alias(f"{c}__{k}") for c in cols for k in CLASSES
    ]
    # One aggregate row for the table, turned into one row per time column.
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    *[F.col(f"{c}__{k}").alias(f"{k}_count") for k in CLASSES],
                )
                for c in cols
            ]
        )
    )
    return classified.agg(*aggs).select(
        F.lit(table).alias("table_name"), "total_rows", per_col.alias("_c")
    ).select("table_name", "_c.column_name", "total_rows", *[f"_c.{k}_count" for k in CLASSES])


def export_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export and time column: null, empty, marker, malformed and valid counts."""
    parts = [_time_quality(read_export(spark, root, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def late_arrival_report(spark: SparkSession, root: str, late_days: int = 3) -> DataFrame:
    """Per export and load day: rows, rows with a valid event time, rows loaded
    ``late_days`` or more days after they happened, and the worst lag."""
    parts = []
    for t in RAW_TABLES:
        df = read_export(spark, root, t).select(
            "statdate", epoch_ms(EVENT_TIME[t]).alias("ms")
        )
        lag = F.datediff(F.try_to_date(F.col("statdate"), "yyyyMMdd"), utc_date("ms"))
        parts.append(
            df.withColumn("lag", lag).groupBy("statdate").agg(
                F.count("*").alias("total_rows"),
                F.count("ms").alias("timed_rows"),
                F.count(F.when(F.col("lag") >= late_days, 1)).alias("late_rows"),
                F.max("lag").cast("int").alias("max_lag_days"),
            ).select(F.lit(t).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per export: rows, distinct rows, exact re-deliveries, and record keys that
    carry two or more different rows (versions)."""
    parts = []
    for t in RAW_TABLES:
        df = read_export(spark, root, t)
        key = RECORD_KEY[t]
        if key is not None:  # both groupings below reuse this one shuffle
            df = df.repartition(key)
        rows = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        if key is None:
            summary = rows.agg(
                F.sum("_n").alias("total_rows"),
                F.count("*").alias("distinct_rows"),
                F.lit(None).cast("bigint").alias("versioned_keys"),
            )
        else:
            per_key = rows.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count("*").alias("_v"))
            summary = per_key.agg(
                F.sum("_rows").alias("total_rows"),
                F.sum("_v").alias("distinct_rows"),
                F.count(F.when(F.col("_v") >= 2, 1)).alias("versioned_keys"),
            )
        parts.append(
            summary.select(
                F.lit(t).alias("table_name"),
                F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
                (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows"))
                .cast("bigint").alias("duplicate_rows"),
                F.col("versioned_keys").cast("bigint").alias("versioned_keys"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def split_invalid_views(views: DataFrame) -> DataFrame:
    """Every view with ``reason``: null for a usable time, else why it is unusable."""
    cls = time_text_class("visited_at")
    return views.select("*", F.when(cls != "valid", cls).alias("reason"))


def quarantine_invalid_views(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write clean product views and a quarantine of unusable ones; return the quarantine.

    One pass writes both sides as the ``side=clean`` and ``side=quarantine`` folders of
    ``target`` (each readable as its own table); the quarantine keeps the reason.
    """
    target = target or scratch_path(spark, "product_views_split")
    split = split_invalid_views(read_export(spark, root, "product_views"))
    side = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine").alias("side")
    split.select("*", side).write.mode("overwrite").partitionBy("side").parquet(target)
    # Read from the parent folder: without an unusable view there is no quarantine folder.
    stored = spark.read.schema(split.schema.add("side", "string")).parquet(target)
    return stored.where("side = 'quarantine'").select(*EXPORT_SCHEMAS["product_views"].names, "reason")


# -- expected results as DuckDB SQL, used by the tests ----------------------------------------------

def _class_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'null' WHEN {c} = '' THEN 'empty' "
        f"WHEN {c} IN ('NULL', '0000-00-00 00:00:00') THEN 'marker' "
        f"WHEN {_ms(c)} IS NOT NULL THEN 'valid' ELSE 'malformed' END"
    )


EXPORT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows,
        count(*) FILTER (WHERE k = 'null') AS null_count, count(*) FILTER (WHERE k = 'empty') AS empty_count,
        count(*) FILTER (WHERE k = 'marker') AS marker_count,
        count(*) FILTER (WHERE k = 'malformed') AS malformed_count,
        count(*) FILTER (WHERE k = 'valid') AS valid_count
        FROM (SELECT {_class_sql(c)} AS k FROM {t})"""
    for t in RAW_TABLES
    for c in TIME_COLUMNS[t]
)

LATE_ARRIVAL_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, statdate, count(*) AS total_rows, count(ms) AS timed_rows,
        count(*) FILTER (WHERE lag >= 3) AS late_rows, max(lag)::INT AS max_lag_days
        FROM (SELECT statdate, ms, date_diff('day', make_timestamp(ms * 1000)::DATE,
                     try_strptime(statdate, '%Y%m%d')::DATE) AS lag
              FROM (SELECT statdate, {_ms(EVENT_TIME[t])} AS ms FROM {t})) GROUP BY statdate"""
    for t in RAW_TABLES
)


def _dup_sql(t: str) -> str:
    key = RECORD_KEY[t]
    versioned = (
        f"(SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {key} HAVING count(*) >= 2))"
        if key else "NULL::BIGINT"
    )
    return (
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
        f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows, "
        f"{versioned} AS versioned_keys"
    )


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(_dup_sql(t) for t in RAW_TABLES)

QUARANTINE_INVALID_VIEWS_SQL = f"""
SELECT *, {_class_sql('visited_at')} AS reason FROM product_views
WHERE {_ms('visited_at')} IS NULL
"""
