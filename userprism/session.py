"""Scratch storage shared by the cluster.

Lineage cuts (``DataFrame.checkpoint``) and the default targets of published results
go below the folder the cluster names in ``spark.checkpoint.dir``. A local session
without that setting gets a private temporary folder; a cluster session without it
is an error, since a machine-local folder is invisible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared scratch root and make sure ``checkpoint()`` can use it."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        root = _local_roots.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; name a shared folder that all executors reach"
            )
        root = tempfile.mkdtemp(prefix="userprism-")
        _local_roots[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, run-unique folder below the scratch root, for default targets."""
    run = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/userprism/{run}/{name}-{uuid.uuid4().hex[:12]}"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for jobs reading about ``input_bytes``.

    Shuffles start with enough partitions for ``partition_bytes`` each and adaptive
    execution coalesces small ones and splits skewed join partitions; scans read
    splits of the same size; streaming state lives in RocksDB rather than the JVM
    heap. Apply with ``SparkSession.builder.config(map=...)``.
    """
    shuffle = max(200, min(200_000, input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared scratch root and read it back.

    Used where a result feeds several later branches or rounds: it is computed once
    (one job, unlike a reliable RDD checkpoint, which recomputes its input), the
    lineage is cut so a lost executor does not replay earlier work, and adaptive
    execution sees the stored size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that this run made with ``scratch_path``."""
    if f"/userprism/{spark.sparkContext.applicationId}/" not in path:
        raise ValueError(f"{path} isn't a scratch folder of this run")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    A reliable checkpoint recomputes its input when writing unless the input is
    persisted, so the rows are persisted (memory, spilling to disk) for the duration
    of the checkpoint and released afterwards.
    """
    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
