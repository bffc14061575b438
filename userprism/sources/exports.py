"""Declared schemas of the raw daily exports and their readers.

Every export keeps its time columns as the exporter wrote them (text); parsing into
moments happens once, in the jobs, through ``userprism.functions.times``. Reading
with a declared schema avoids a schema-inference pass over the files and keeps the
``statdate`` load day as text even where a path layout would suggest a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


EXPORT_SCHEMAS: dict[str, T.StructType] = {
    "product_views": _schema(
        ("app_id", S), ("user_id", S), ("product_id", S), ("visited_at", S),
        ("client_type", I), ("page_path", S), ("statdate", S),
    ),
    "page_visits": _schema(
        ("app_id", S), ("user_id", S), ("visited_at", S), ("client_type", I), ("statdate", S),
    ),
    "shop_orders": _schema(
        ("order_id", S), ("app_id", S), ("user_id", S), ("product_id", S), ("price", S),
        ("order_state", I), ("settle_status", I), ("use_collection", I), ("goods_type", I),
        ("ship_state", I), ("created_at", S), ("updated_at", S), ("statdate", S),
    ),
    "favorites": _schema(
        ("id", L), ("app_id", S), ("user_id", S), ("content_id", S), ("content_type", I),
        ("content", S), ("type", I), ("state", I), ("updated_at", S), ("created_at", S),
        ("statdate", S),
    ),
    "checkins": _schema(
        ("id", L), ("app_id", S), ("user_id", S), ("activity_id", S), ("created_at", S),
        ("updated_at", S), ("statdate", S),
    ),
    "exam_entries": _schema(
        ("id", L), ("app_id", S), ("user_id", S), ("exam_id", S), ("score", I),
        ("created_at", S), ("updated_at", S), ("statdate", S),
    ),
    "exercise_answers": _schema(
        ("id", L), ("app_id", S), ("answer_user_id", S), ("exercise_id", S), ("content", S),
        ("created_at", S), ("updated_at", S), ("statdate", S),
    ),
    "community_members": _schema(
        ("id", L), ("app_id", S), ("user_id", S), ("community_id", S), ("created_at", S),
        ("updated_at", S), ("statdate", S),
    ),
    "member_purchases": _schema(
        ("id", L), ("app_id", S), ("user_id", S), ("created_at", S), ("updated_at", S),
        ("expire_at", S), ("statdate", S),
    ),
    "app_users": _schema(
        ("id", L), ("app_id", S), ("user_id", S), ("phone", S), ("phone_bak", S),
        ("wx_nickname", S), ("wx_name", S), ("extraInt", S), ("is_seal", S), ("wx_account", S),
        ("wx_gender", S), ("wx_country", S), ("wx_province", S), ("wx_city", S), ("wx_email", S),
        ("industry", S), ("company", S), ("job", S), ("birth", S), ("age", I),
        ("created_at", S), ("updated_at", S), ("statdate", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(EXPORT_SCHEMAS)

# The nine activity exports, with the column naming the user and the event time.
ACTIVITY_TABLES: dict[str, tuple[str, str]] = {
    "product_views": ("user_id", "visited_at"),
    "page_visits": ("user_id", "visited_at"),
    "shop_orders": ("user_id", "created_at"),
    "favorites": ("user_id", "created_at"),
    "checkins": ("user_id", "created_at"),
    "exam_entries": ("user_id", "created_at"),
    "exercise_answers": ("answer_user_id", "created_at"),
    "community_members": ("user_id", "created_at"),
    "member_purchases": ("user_id", "created_at"),
}


def export_path(root: str, table: str) -> str:
    """Location of one export below a dataset folder (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{table}.parquet"


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a single-split scan over all cores.

    A small export (one file, one row group) is read by one task, leaving the
    per-row parsing and partial aggregation to a single core. A scan with one split
    holds at most ``spark.sql.files.maxPartitionBytes`` of data, so the round-robin
    shuffle added here is bounded; scans with more splits are returned unchanged and
    large inputs never pay for an extra shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the scan as it is
        return df
    if cores > 1 and splits == 1:
        return df.repartition(cores)
    return df


def read_export(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw export with its declared schema."""
    return spread_small_input(spark.read.schema(EXPORT_SCHEMAS[table]).parquet(export_path(root, table)))


# The catalogue: which products hold which content items. It has no user.
CONTENT_PRODUCTS = _schema(
    ("app_id", S), ("content_id", S), ("product_id", S), ("created_at", S), ("updated_at", S), ("statdate", S),
)


def read_content_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue's links between content items and products."""
    return spark.read.schema(CONTENT_PRODUCTS).parquet(export_path(root, "content_products"))


def read_export_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read an export folder (or glob) as a file stream with its declared schema."""
    reader = spark.readStream.schema(EXPORT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
