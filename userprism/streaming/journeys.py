"""Streams over what users view and buy: the view credited with each order, and finished sessions.

Files of both exports arrive in any order, months late at times, and no row is dropped
for it. As for feature tables, each micro-batch is stored by hash bucket of its key
(``RowStore``), what it touches is computed again from the stored rows, and the results
replace the old ones. A micro-batch that is replayed after a stop gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userprism.functions.times import duckdb_epoch_ms as _ms
from userprism.functions.times import epoch_ms
from userprism.operators.filters import rows_of_keys
from userprism.operators.sessions import SESSION_START, session_summaries
from userprism.plans.features import KEY
from userprism.plans.orders import VIEW_KEY, credit_views
from userprism.plans.products import SESSION_GAP_MS
from userprism.session import materialize
from userprism.sinks.tables import merge_by_key, read_merged
from userprism.sources.exports import EXPORT_SCHEMAS, read_export_stream
from userprism.streaming.features import MAX_FILES_PER_BATCH, RowStore, landing_path, run_until_caught_up, stream_paths

VIEW_COLUMNS = [*VIEW_KEY, "visited_at", "client_type"]


def attribute_orders(
    spark: SparkSession, orders: str, views: str, target: str, checkpoint: str, max_files: int | None = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Keep each paid current order's credited view at ``target`` current from files of both exports.

    An order is computed again when a version of it or a view of its product by its buyer
    arrives. Returns the table read back; rerun with the same ``checkpoint`` for later files.
    """
    root = checkpoint.rstrip("/")
    by_order, by_buyer, seen = RowStore(f"{root}/orders", ("order_id",)), RowStore(f"{root}/buyers", KEY), RowStore(f"{root}/views", KEY)
    order_columns = EXPORT_SCHEMAS["shop_orders"].names

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        versions, visits = (batch.where(F.col("is_order") == flag).select(columns) for flag, columns in ((True, order_columns), (False, VIEW_COLUMNS)))
        by_order.add(versions, batch_id)
        seen.add(visits, batch_id)
        buyers = versions.select("order_id", *VIEW_KEY).distinct()
        by_buyer.add(buyers, batch_id)
        # Orders of products that their buyer has now been seen to view.
        new_views = visits.select(*VIEW_KEY).distinct().persist()
        viewed = by_buyer.rows_of(new_views, buyers, tuple(VIEW_KEY)).select("order_id")
        touched = materialize(versions.select("order_id").unionByName(viewed).distinct(), "touched-orders")
        orders = by_order.rows_of(touched, versions).persist()
        merge_by_key(spark, target, credit_views(orders, seen.rows_of(orders, visits, tuple(VIEW_KEY))), ("order_id",), touched=touched)
        for kept in (orders, new_views, batch):
            kept.unpersist()

    sources = [read_export_stream(spark, path, table, max_files).withColumn("is_order", F.lit(table == "shop_orders")) for path, table in ((orders, "shop_orders"), (views, "product_views"))]
    both = sources[0].unionByName(sources[1], allowMissingColumns=True)
    run_until_caught_up(both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    empty = [spark.createDataFrame([], EXPORT_SCHEMAS[table]) for table in ("shop_orders", "product_views")]
    return read_merged(spark, target, credit_views(*empty).schema)


def stream_order_attribution(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Each paid order with the buyer's last view of the product, kept current while both exports stream in."""
    target, checkpoint = stream_paths(spark, "order_attribution", target, checkpoint)
    return attribute_orders(spark, landing_path(root, "shop_orders"), landing_path(root, "product_views"), target, checkpoint)


def view_sessions(views: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions of each user key with their number of views and the last product seen.

    ``views`` has ``app_id``, ``user_id``, ``product_id`` and ``ms``, the keys and ``ms`` not null.
    """
    sessions = session_summaries(views, KEY, "ms", "product_id", gap_ms).select(
        *KEY, F.col(SESSION_START).alias("start_ms"), F.col("session_end_ms").alias("end_ms"), F.col("events").cast("bigint").alias("views")
    )
    last = views.groupBy(*KEY, F.col("ms").alias("end_ms")).agg(F.max("product_id").alias("last_product_id"))
    return sessions.join(last, [*KEY, "end_ms"]).select(*KEY, "start_ms", "end_ms", "views", "last_product_id")


def finish_sessions(
    spark: SparkSession, views: str, target: str, checkpoint: str, gap_ms: int = SESSION_GAP_MS, max_files: int | None = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Write each browsing session to ``target`` once its user has been idle for longer than ``gap_ms``.

    The clock is the latest view of anyone that has arrived. A late view corrects
    sessions that were already written. Returns the finished sessions.
    """
    root = checkpoint.rstrip("/")
    seen, clock, sessions = RowStore(f"{root}/views", KEY), f"{root}/clock", f"{root}/sessions"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.agg(F.max("ms").alias("ms")).write.mode("overwrite").parquet(f"{clock}/batch={batch_id}")
        times = spark.read.schema("ms long, batch long").parquet(clock)
        before, now = times.agg(F.coalesce(F.max(F.when(F.col("batch") < batch_id, F.col("ms"))), F.lit(-(1 << 62))), F.coalesce(F.max("ms"), F.lit(-(1 << 62)))).first()
        named = batch.where("app_id is not null and user_id is not null")
        touched = seen.add(named, batch_id).select(*KEY).distinct()
        every = merge_by_key(spark, sessions, view_sessions(seen.rows_of(touched, named), gap_ms), KEY)
        # Besides the users seen now, those whose last session the clock has just left behind.
        due = every.where((F.col("end_ms") >= before - gap_ms) & (F.col("end_ms") < now - gap_ms)).select(*KEY)
        changed = materialize(touched.unionByName(due).distinct(), "changed-users")
        merge_by_key(spark, target, rows_of_keys(every, changed, KEY).where(F.col("end_ms") < now - gap_ms), KEY, touched=changed)
        batch.unpersist()

    stream = read_export_stream(spark, views, "product_views", max_files).select("app_id", "user_id", "product_id", epoch_ms("visited_at").alias("ms")).where("ms is not null")
    run_until_caught_up(stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint))
    schema = view_sessions(spark.createDataFrame([], "app_id string, user_id string, product_id string, ms long"), gap_ms).schema
    return read_merged(spark, target, schema).select(
        *KEY, F.timestamp_millis("start_ms").alias("session_start"), F.timestamp_millis("end_ms").alias("session_end"), "views", "last_product_id"
    )


def stream_idle_sessions(spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Browsing sessions whose user has been idle for half an hour, from the streaming view log."""
    target, checkpoint = stream_paths(spark, "idle_sessions", target, checkpoint)
    return finish_sessions(spark, landing_path(root, "product_views"), target, checkpoint)


# -- expected results as DuckDB SQL, used by the tests ----------------------------------------------

IDLE_SESSIONS_SQL = f"""
WITH v AS (SELECT app_id, user_id, product_id, {_ms('visited_at')} AS ms FROM product_views),
k AS (SELECT * FROM v WHERE ms IS NOT NULL AND user_id IS NOT NULL AND app_id IS NOT NULL),
g AS (SELECT *, coalesce(ms - lag(ms) OVER (PARTITION BY app_id, user_id ORDER BY ms) > 1800000, true) AS fresh FROM k),
s AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY app_id, user_id ORDER BY ms) AS n FROM g),
e AS (SELECT *, max(ms) OVER (PARTITION BY app_id, user_id, n) AS last FROM s)
SELECT app_id, user_id, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end, count(*) AS views,
       max(product_id) FILTER (WHERE ms = last) AS last_product_id
FROM e GROUP BY app_id, user_id, n HAVING max(ms) + 1800000 < (SELECT max(ms) FROM v)
"""
