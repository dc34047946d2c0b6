"""Spark session setup and helpers for checkpointing, partitioning and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
ROWS_PER_KEY_SETTING = "spark.tallyforge.rowsPerKey"
BROADCAST_ROWS_SETTING = "spark.tallyforge.broadcastRows"

# Maximum number of chunks per task slot. Using several per slot helps balance the load.
CHUNKS_PER_TASK = 4

SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("tallyforge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    On a cluster, it must be configured through ``spark.checkpoint.dir``. Only local sessions
    fall back to a temporary folder when it is unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyforge-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for output with no explicit destination."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tallyforge/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def compute_num_partitions(
    spark: SparkSession, size: int, max_partition_size: int
) -> int:
    """Return the partition count for a workload of ``size`` where each task adds overhead.

    This is the smallest positive multiple of the core count that keeps each partition within
    ``max_partition_size``.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(size / (num_cores * max_partition_size)), 1)


def rows_per_key(spark: SparkSession) -> int:
    """Return the maximum rows a join key may produce before it is split across tasks."""
    return int(spark.conf.get(ROWS_PER_KEY_SETTING, "50000"))


def fits_broadcast(spark: SparkSession, num_rows: int) -> bool:
    """Return whether ``num_rows`` is within the broadcast threshold, assuming narrow rows."""
    return num_rows <= int(spark.conf.get(BROADCAST_ROWS_SETTING, "1000000"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan of very few files across all cores before expensive per-row work.

    An input with enough files or splits to saturate the cluster is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > num_cores or len(df.inputFiles()) >= num_cores:
        return df
    return df.repartition(num_cores)


def repartition_round_robin(df: DataFrame, column: str, num_chunks: int) -> DataFrame:
    """Assign chunks to partitions round-robin by the zero-based chunk ID in ``column``.

    Hash partitioning a few large chunks would leave some tasks idle and give others several.
    """
    num_tasks = min(num_chunks, CHUNKS_PER_TASK * get_parallelism(df.sparkSession))
    return df.withColumn(column, F.col(column).cast("int")).repartitionById(
        num_tasks, F.col(column)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
