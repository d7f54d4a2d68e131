"""Utilities for session setup, the shared working directory and running Spark actions concurrently."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Recommended settings for these jobs. None of them affect results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A 512 x 512 image takes 3 MB in the reader, so the default batch of 4096 rows would exceed executor memory.
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_MIN_ROWS_PER_FILE = 20_000

# To keep all cores busy, a task's work is split into at most this many parts.
_MAX_SPLIT = 16


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``SESSION_SETTINGS``; ``overrides`` take precedence."""
    return (
        SparkSession.builder.appName("cohortfuse")
        .config(map=SESSION_SETTINGS | (overrides or {}))
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when Python ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="cohortfuse-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/cohortfuse/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss.

    Each partition is written as one file. Adaptive query execution normally coalesces small partitions. When that is
    disabled, coalesce by row count here so that a small table does not produce hundreds of nearly empty files.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    if all(
        spark.conf.get(setting).lower() == "true" for setting in _AQE_COALESCE_SETTINGS
    ):
        return rows.checkpoint()
    persisted_df = rows.select("*").persist(StorageLevel.DISK_ONLY)
    try:
        return persisted_df.coalesce(
            persisted_df.count() // _MIN_ROWS_PER_FILE + 1
        ).checkpoint()
    finally:
        persisted_df.unpersist()


def get_task_count(spark: SparkSession, total_size: int, max_task_size: int) -> int:
    """Return a task count that limits each task to about ``max_task_size`` without needlessly leaving cores idle.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition count. That bounds
    neither task memory nor the size of the batches passed to Python.
    """
    min_tasks = total_size / max_task_size
    return math.ceil(
        max(
            min_tasks,
            min(min_tasks * _MAX_SPLIT, spark.sparkContext.defaultParallelism),
            1,
        )
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small jobs can use task slots left idle by large ones."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
