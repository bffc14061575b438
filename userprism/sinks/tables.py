"""Publishing results.

A target is either a catalog table name (``db.table``) or a storage path (anything
containing ``/`` or a scheme). Every writer replaces exactly what it names:

* ``overwrite_table``      the whole table, created when missing, columns by name;
* ``overwrite_partition``  one ``statdate`` partition, sparing the others, and an
                           empty result leaves that day empty (a dynamic partition
                           overwrite would keep the old day instead);
* ``overwrite_csv``        a CSV folder with a header, lists encoded as JSON text;
* ``merge_by_key``         rows of touched user keys, rewriting only the hash buckets
                           that hold them.

Every replacement of published rows is first computed into a scratch folder, and one that is stopped half-way
is finished by the next write (see ``userprism.sinks.replacement``). Writers return
the target read back, so callers continue from stored data rather than from the lineage
that produced it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userprism.session import discard, scratch_path
from userprism.sinks.replacement import finish_replacements, replace_data, writer

BUCKET_COLUMN = "key_bucket"
# Stored with every row of a merge target: the number of buckets it was laid out with.
# Null marks a row that only keeps an emptied bucket's place.
BUCKETS_COLUMN = "key_buckets"
# Values are written as they are; line ends other than \n are data. Quotes are doubled.
CSV_OPTIONS = {
    "header": True, "escape": '"', "emptyValue": "", "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def is_path(target: str) -> bool:
    """True for storage paths, false for catalog table names."""
    return "/" in target or ":" in target


@writer
def write_folder(rows: DataFrame, target: str, fmt: str) -> None:
    rows.write.mode("overwrite").format(fmt).save(target)


@writer
def write_table(rows: DataFrame, target: str) -> None:
    rows.write.insertInto(target, overwrite=True)


def overwrite_table(
    spark: SparkSession, df: DataFrame, target: str, fmt: str = "parquet"
) -> DataFrame:
    """Replace all content of ``target`` with ``df``, creating it when missing.

    An existing catalog table keeps its column order and ``df`` is aligned to it by
    name; a path target is rewritten whole.
    """
    columns = df.columns
    if is_path(target):
        replace_data(write_folder, df, target, folder=target, fmt=fmt)
        return spark.read.format(fmt).load(target).select(*columns)
    if spark.catalog.tableExists(target):
        existing = spark.table(target).columns
        if sorted(existing) != sorted(columns):
            raise ValueError(f"{target} has columns {existing}, result has {columns}")
        replace_data(write_table, df.select(*existing), target)
    else:
        df.write.mode("overwrite").format(fmt).saveAsTable(target)
    return spark.table(target).select(*columns)


def _with_string_partition(schema: T.StructType, partition: str) -> T.StructType:
    fields = [f for f in schema.fields if f.name != partition]
    return T.StructType(fields + [T.StructField(partition, T.StringType(), True)])


def read_partitioned(
    spark: SparkSession, target: str, schema: T.StructType, partition: str = "statdate"
) -> DataFrame:
    """Read a partitioned path or table; the partition column stays text."""
    if not is_path(target):
        return spark.table(target)
    full = _with_string_partition(schema, partition)
    return spark.read.schema(full).option("basePath", target).parquet(target)


def partition_folder(target: str, partition: str, value: str) -> str:
    return f"{target.rstrip('/')}/{partition}={value}"


@writer
def write_partition_folder(rows: DataFrame, target: str, partition: str, value: str) -> None:
    rows.write.mode("overwrite").parquet(partition_folder(target, partition, value))


@writer
def write_table_partition(rows: DataFrame, target: str, partition: str, value: str) -> None:
    view = f"userprism_partition_{abs(hash((target, value)))}"
    rows.createOrReplaceTempView(view)
    rows.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {target} PARTITION (`{partition}` = :value) SELECT * FROM {view}",
        args={"value": value},
    )
    rows.sparkSession.catalog.dropTempView(view)


def overwrite_partition(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    value: str,
    partition: str = "statdate",
) -> DataFrame:
    """Replace the ``partition = value`` day of ``target`` with ``df``.

    Other days are untouched; an empty ``df`` leaves the day empty; a rerun writes the
    same day again. ``df`` may carry the partition column (it must equal ``value``).
    Returns the whole target read back.
    """
    data = df.drop(partition) if partition in df.columns else df
    out_schema = data.schema
    if is_path(target):
        folder = partition_folder(target, partition, value)
        replace_data(write_partition_folder, data, target, part=value, folder=folder, partition=partition, value=value)
        return read_partitioned(spark, target, out_schema, partition)
    if not spark.catalog.tableExists(target):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out_schema.fields)
        spark.sql(
            f"CREATE TABLE {target} ({cols}, `{partition}` string) USING parquet "
            f"PARTITIONED BY (`{partition}`)"
        )
    existing = [c for c in spark.table(target).columns if c != partition]
    replace_data(write_table_partition, data.select(*existing), target, part=value, partition=partition, value=value)
    return spark.table(target)


@writer
def write_csv(rows: DataFrame, target: str) -> None:
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(target)


def overwrite_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace a CSV folder with ``df`` and a header line; lists become JSON text.

    White space, quotes, backslashes and line ends inside values come back unchanged: a
    value that holds a quote or a line end is quoted, a quote in it is doubled, and
    readers need ``multiLine``. CSV reads empty text back as null, so null and ``''`` are
    not distinguished.
    """
    cols = [
        F.to_json(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
        else F.col(f.name)
        for f in df.schema.fields
    ]
    replace_data(write_csv, df.select(*cols), path, folder=path)
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in df.columns])
    return spark.read.schema(schema).options(multiLine=True, **CSV_OPTIONS).csv(path)


def key_bucket(keys: tuple[str, ...], buckets: int) -> F.Column:
    """Stable hash bucket of a (possibly null) key, used to lay out merge targets."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def merge_by_key(
    spark: SparkSession,
    target: str,
    updates: DataFrame,
    keys: tuple[str, ...] = ("app_id", "user_id"),
    buckets: int = 64,
    touched: DataFrame | None = None,
) -> DataFrame:
    """Replace the rows of every key in ``updates`` and add new keys; others stay.

    Keys that only ``touched`` names lose their rows.

    The target is a path laid out by ``key_bucket`` partitions; ``buckets`` counts for a
    new target, an existing one keeps the number it was laid out with. Only buckets
    holding a touched key are read and rewritten (dynamic partition overwrite), through
    a staged copy so the target is never read and written by the same job. ``updates``
    must hold complete rows for its keys, which makes a rerun give the same table.
    Keys compare null-safely. Returns the whole target read back, without buckets.
    """
    finish_replacements(spark, target)
    # A first write that broke off leaves a folder without rows, which is empty too.
    stored = _read_buckets(spark, target, updates.schema).select(BUCKETS_COLUMN).dropna().first()
    if stored:
        path = scratch_path(spark, "merge-updates")
        updates.write.parquet(path)
        _merge_buckets(spark, target, spark.read.schema(updates.schema).parquet(path), keys, stored[0], touched)
        discard(spark, path)
    else:
        replace_data(write_buckets, _with_buckets(updates, keys, buckets), target, folder=target)
    return read_merged(spark, target, updates.schema)


def _bucketed(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BUCKETS_COLUMN, T.IntegerType()), T.StructField(BUCKET_COLUMN, T.IntegerType())])


def _read_buckets(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(_bucketed(schema)).parquet(target)
    except AnalysisException as exc:  # a missing target is empty
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _bucketed(schema))


def read_merged(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """A table kept by ``merge_by_key``, without its buckets; empty before the first merge."""
    finish_replacements(spark, target)
    return _read_buckets(spark, target, schema).where(F.col(BUCKETS_COLUMN).isNotNull()).select(*schema.names)


def _with_buckets(rows: DataFrame, keys: tuple[str, ...], buckets: int) -> DataFrame:
    return rows.withColumns({BUCKETS_COLUMN: F.lit(buckets), BUCKET_COLUMN: key_bucket(keys, buckets)})


def _merge_buckets(spark: SparkSession, target: str, updates: DataFrame, keys: tuple[str, ...], buckets: int, touched: DataFrame | None) -> None:
    current = _read_buckets(spark, target, updates.schema)
    # At most ``buckets`` numbers, so the scan reads only the folders it needs.
    replaced = updates.select(*keys) if touched is None else updates.select(*keys).unionByName(touched.select(*keys))
    numbers = [row[0] for row in replaced.select(key_bucket(keys, buckets)).distinct().collect()]
    old = current.where(F.col(BUCKET_COLUMN).isin(numbers) & F.col(BUCKETS_COLUMN).isNotNull())
    cond = [old[k].eqNullSafe(replaced[k]) for k in keys]
    merged = old.join(replaced, cond, "left_anti").unionByName(_with_buckets(updates, keys, buckets))
    if touched is not None:
        # A bucket that loses its last row keeps an empty one, so that it is written again.
        empty = replaced.select(key_bucket(keys, buckets).alias(BUCKET_COLUMN)).distinct().withColumn(BUCKETS_COLUMN, F.lit(None).cast("int"))
        merged = merged.unionByName(empty, allowMissingColumns=True)
    replace_data(write_buckets, merged, target)


@writer
def write_buckets(rows: DataFrame, target: str) -> None:
    # Rebalancing by bucket clusters each bucket into few files; adaptive execution
    # splits a bucket that is too big for one task.
    rows.hint("rebalance", BUCKET_COLUMN).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(BUCKET_COLUMN).parquet(target)
