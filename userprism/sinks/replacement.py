"""Replacing published data so that a stop loses neither the old nor the new rows.

A replacement is first computed into a scratch folder. Then a record of what is to be
written where is stored, the published data is replaced, and the record is cleared. A job
that fails while computing leaves the published data as it was. One that is stopped while
replacing leaves the record and the complete new rows: the next write of the target, or
read of a table that is merged by key, finds them and finishes the replacement first.

Where nothing has been published yet, there is nothing to lose and rows are written only once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from userprism.session import checkpoint_root, discard, scratch_path

Writer = Callable[..., None]
_writers: dict[str, Writer] = {}


def writer(function: Writer) -> Writer:
    """Register ``function(rows, target, **options)``, which replaces data and can be repeated."""
    _writers[function.__name__] = function
    return function


def _records(spark: SparkSession, target: str) -> str:
    """The folder with the records of a target's unfinished replacements."""
    return f"{checkpoint_root(spark)}/userprism/replacements/{hashlib.sha256(target.rstrip('/').encode()).hexdigest()[:32]}"


def _open(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _store(spark: SparkSession, path: str, text: str) -> None:
    place, files = _open(spark, path)
    out = files.create(place, True)
    out.write(bytearray(text.encode()))
    out.close()


def finish_replacements(spark: SparkSession, target: str) -> None:
    """Finish what stopped jobs left half replaced in ``target``; usually there is nothing to do."""
    folder, files = _open(spark, _records(spark, target))
    if not files.exists(folder):
        return
    for status in files.listStatus(folder):
        # A record ends with its line; what a stopped job wrote in part had not begun to replace anything.
        text = spark._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(files.open(status.getPath())) if status.getLen() else b""
        if bytes(text).endswith(b"\n"):
            record = json.loads(bytes(text))
            rows = spark.read.schema(T.StructType.fromJson(record["schema"])).parquet(record["rows"])
            _writers[record["writer"]](rows, target, **record["options"])
            _store(spark, status.getPath().toString(), "")


def replace_data(
    write: Writer, df: DataFrame, target: str, part: str = "", folder: str | None = None, **options: str | int
) -> None:
    """Replace ``target``, or a ``part`` of it, by ``write`` (see ``writer``) with the rows of ``df``.

    ``folder`` names the one folder that ``write`` replaces, if it does; a new one is written directly.
    """
    spark = df.sparkSession
    finish_replacements(spark, target)
    if folder:
        place, files = _open(spark, folder)
        if not files.exists(place):
            write(df, target, **options)
            return
    path = scratch_path(spark, "replacement")
    df.write.parquet(path)
    record = f"{_records(spark, target)}/{hashlib.sha256(part.encode()).hexdigest()[:16]}"
    content = {"rows": path, "schema": df.schema.jsonValue(), "writer": write.__name__, "options": options}
    _store(spark, record, json.dumps(content) + "\n")
    write(spark.read.schema(df.schema).parquet(path), target, **options)
    _store(spark, record, "")
    discard(spark, path)
