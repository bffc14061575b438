"""Feature tables maintained from streams of export files.

Export files arrive in any order, with rows loaded months after they happened, so no
watermark drops late rows. Nor is a user's history kept as streaming state. Each stream

* reads new files of a landing folder with the export's declared schema;
* stores the typed rows of each micro-batch below the checkpoint, under the batch's number
  and the hash bucket of their key;
* computes every key that the batch touched again, from the stored rows of its bucket, and
  merges the results into the published table by key (``merge_by_key``).

A micro-batch that is replayed after a failure overwrites its own stored rows and merges
the same complete values again: restarts neither lose nor double count rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from userprism.functions.orders import is_paid
from userprism.functions.times import duckdb_epoch_ms as _ms
from userprism.functions.times import epoch_ms, utc_hour_start
from userprism.operators.filters import rows_of_keys
from userprism.plans.features import (
    KEY,
    ORDER_PROFILE,
    VISIT_ACTIVITY,
    VISITED_PRODUCTS,
    Feature,
    aggregate_feature,
    compute_feature,
)
from userprism.session import scratch_path
from userprism.sinks.tables import key_bucket, merge_by_key, read_merged
from userprism.sources.exports import EXPORT_SCHEMAS, export_path, read_export_stream


# A backlog is consumed in micro-batches of at most this many files, so a stream
# started over months of exports does not turn into one enormous batch.
MAX_FILES_PER_BATCH = 1000


def landing_path(root: str, table: str) -> str:
    """The files of one export below a dataset folder, as a stream source glob."""
    return export_path(root, table) + "*"


class RowStore:
    """Rows of a stream by micro-batch and by hash bucket of their key."""

    def __init__(self, path: str, keys: tuple[str, ...], buckets: int = 256):
        self.path, self.keys, self.buckets = path.rstrip("/"), keys, buckets

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a micro-batch's rows, replacing what an earlier try of it left, and return them."""
        own = f"{self.path}/batch={batch_id}"
        bucketed = rows.withColumn("bucket", key_bucket(self.keys, self.buckets))
        bucketed.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(own)
        return self._read(rows, own)

    def rows_of(self, wanted: DataFrame, like: DataFrame, keys: tuple[str, ...] | None = None) -> DataFrame:
        """All stored rows whose key is in ``wanted``, read from their buckets alone; ``like`` has their columns.

        ``keys`` can name more columns to match besides the store's own.
        """
        numbers = [row[0] for row in wanted.select(key_bucket(self.keys, self.buckets)).distinct().collect()]
        stored = self._read(like, self.path).where(F.col("bucket").isin(numbers))
        return rows_of_keys(stored, wanted, keys or self.keys).select(like.columns)

    def _read(self, like: DataFrame, path: str) -> DataFrame:
        schema = T.StructType([*like.schema.fields, T.StructField("bucket", T.IntegerType())])
        return like.sparkSession.read.schema(schema).parquet(path)


def _keep_current(
    stream: DataFrame, keys: tuple[str, ...], compute: Callable[[DataFrame], DataFrame], target: str, checkpoint: str
) -> DataStreamWriter:
    """A writer that stores each micro-batch and merges ``compute`` of every touched key's rows."""
    store = RowStore(f"{checkpoint.rstrip('/')}/rows", keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        touched = store.add(batch, batch_id)
        merge_by_key(batch.sparkSession, target, compute(store.rows_of(touched, batch)), keys)

    return stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)


def run_until_caught_up(writer: DataStreamWriter) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def maintain_feature(
    spark: SparkSession,
    source: str,
    feature: Feature,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Consume the files available under ``source`` into the ``feature`` table at
    ``target``, in micro-batches of at most ``max_files_per_trigger`` files; rerun with
    the same ``checkpoint`` to pick up files that arrive later. Returns the table read
    back."""
    run_until_caught_up(_feature_writer(spark, source, feature, target, checkpoint, max_files_per_trigger))
    empty = spark.createDataFrame([], EXPORT_SCHEMAS[feature.source])
    return read_merged(spark, target, compute_feature(empty, feature).schema)


def _feature_writer(
    spark: SparkSession, source: str, feature: Feature, target: str, checkpoint: str, max_files: int | None
) -> DataStreamWriter:
    rows = feature.prepare(read_export_stream(spark, source, feature.source, max_files))
    return _keep_current(rows, KEY, lambda df: aggregate_feature(df, feature), target, checkpoint)


def stream_paths(spark: SparkSession, name: str, target: str | None, checkpoint: str | None):
    return target or scratch_path(spark, name), checkpoint or scratch_path(spark, f"{name}-checkpoint")


def stream_visit_activity(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Visit times and latest visit per user key, kept current from the visit log."""
    target, checkpoint = stream_paths(spark, "visit_activity", target, checkpoint)
    return maintain_feature(spark, landing_path(root, "page_visits"), VISIT_ACTIVITY, target, checkpoint)


def stream_visited_products(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Product view records per user key, kept current from the product view log."""
    target, checkpoint = stream_paths(spark, "visited_products", target, checkpoint)
    return maintain_feature(spark, landing_path(root, "product_views"), VISITED_PRODUCTS, target, checkpoint)


def stream_order_profile(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The order profile per user key, kept current from order export files."""
    target, checkpoint = stream_paths(spark, "order_profile", target, checkpoint)
    return maintain_feature(spark, landing_path(root, "shop_orders"), ORDER_PROFILE, target, checkpoint)


def hourly_product_views(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Per tenant and UTC hour: views and distinct viewers, late rows included."""
    stream = read_export_stream(spark, source, "product_views", MAX_FILES_PER_BATCH)
    rows = stream.select("app_id", "user_id", epoch_ms("visited_at").alias("ms")).where(
        F.col("app_id").isNotNull() & F.col("ms").isNotNull()
    ).select("app_id", utc_hour_start("ms").alias("hour_start"), "user_id")
    keys = ("app_id", "hour_start")

    def count_views(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").alias("views"), F.countDistinct("user_id").alias("viewers"))

    run_until_caught_up(_keep_current(rows, keys, count_views, target, checkpoint))
    return read_merged(spark, target, count_views(spark.createDataFrame([], rows.schema)).schema)


def stream_hourly_product_views(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Hourly product view counts and viewers per tenant from the streaming view log."""
    target, checkpoint = stream_paths(spark, "hourly_product_views", target, checkpoint)
    return hourly_product_views(spark, landing_path(root, "product_views"), target, checkpoint)


def append_paid_orders(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Append every paid order row to ``target`` exactly once (file sink with a
    commit log, so a restart neither loses nor repeats rows)."""
    stream = read_export_stream(spark, source, "shop_orders", MAX_FILES_PER_BATCH).where(is_paid())
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", target)
    run_until_caught_up(writer.option("checkpointLocation", checkpoint))
    return spark.read.schema(EXPORT_SCHEMAS["shop_orders"]).parquet(target)


def stream_paid_orders_sink(
    spark: SparkSession, root: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Every paid order row of the streaming order export, appended exactly once."""
    target, checkpoint = stream_paths(spark, "paid_orders", target, checkpoint)
    return append_paid_orders(spark, landing_path(root, "shop_orders"), target, checkpoint)


# -- expected results as DuckDB SQL, used by the tests ----------------------------------------------

HOURLY_PRODUCT_VIEWS_SQL = f"""
SELECT app_id, make_timestamp((ms // 3600000) * 3600000 * 1000) AS hour_start, count(*) AS views,
       count(DISTINCT user_id) AS viewers
FROM (SELECT app_id, user_id, {_ms('visited_at')} AS ms FROM product_views)
WHERE app_id IS NOT NULL AND ms IS NOT NULL GROUP BY ALL
"""


def start_feature_stream(
    spark: SparkSession,
    source: str,
    feature: Feature,
    target: str,
    checkpoint: str,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = MAX_FILES_PER_BATCH,
):
    """Start a long-running stream that keeps ``feature`` at ``target`` current,
    processing new files every ``interval``. Returns the ``StreamingQuery``; stop it
    with ``query.stop()`` and restart with the same checkpoint to resume."""
    writer = _feature_writer(spark, source, feature, target, checkpoint, max_files_per_trigger)
    return writer.trigger(processingTime=interval).queryName(f"userprism-{feature.name}").start()
