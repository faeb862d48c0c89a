"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_GROUP_ROWS = "spark.pactline.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 500_000
KEY_BUCKETS = "spark.pactline.keyBuckets"
_DEFAULT_KEY_BUCKETS = 32
_MAX_CONCURRENT_JOBS = 8
_ROWS_PER_SORT_TASK = 400_000
# A cluster that is still starting reports fewer cores than it will have.
_MIN_AGGREGATION_TASKS = 12

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash joins to sort-merge joins when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Snapshots compress very well, so scale up size estimates to avoid broadcasting large tables.
    "spark.sql.sources.fileCompressionFactor": "10",
    # The reports generate more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streams keep one state row per record, so use RocksDB to keep state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("pactline").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group for a single task; larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))


def key_buckets(spark: SparkSession) -> int:
    """Return the number of hash buckets for a new table that is updated by key."""
    return int(spark.conf.get(KEY_BUCKETS, str(_DEFAULT_KEY_BUCKETS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sort_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count high enough to utilize the cluster and let each task sort in memory."""
    min_tasks = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return max(min_tasks, row_count // _ROWS_PER_SORT_TASK + 1)


def aggregation_task_count(spark: SparkSession) -> int:
    """Return the maximum scan task count for aggregating a history table to one row per record.

    Each task shuffles one row per record it reads, and every daily snapshot contains all records.
    With one task per file split, the shuffle would grow quadratically with the record count.
    """
    return max(_MIN_AGGREGATION_TASKS, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks don't leave the cluster idle.

    If a job fails, the others finish before the exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
