"""Prepare snapshots for day-partitioned writes, shuffling only rows not clustered by day."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.operators.sieve import Sieve

_SPLIT_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_SIZE = "8m"
_MIN_ROWS_PER_FILE = 2_000


def split_clustered_and_scattered(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows already clustered by day and the rest. Triggers a count job.

    Nightly loads are mostly clustered. Late-arriving rows, or a table sorted by record, would
    produce a small file for every task and day.
    """
    with_file = history.withColumn("_file", F.input_file_name())
    file_day_keys = ["_file", "snapshot_day"]
    by_task = with_file.select(*file_day_keys, F.spark_partition_id().alias("task"))
    avg_counts = (
        by_task.groupBy(by_task.columns)
        .count()
        .groupBy(file_day_keys)
        .agg(F.avg("count").alias("n"))
    )
    clustered_filter = Sieve.of(
        avg_counts.filter(F.col("n") >= _MIN_ROWS_PER_FILE).select(file_day_keys)
    ).stored()
    return clustered_filter.passing(with_file).drop("_file"), clustered_filter.rest(
        with_file
    ).drop("_file")


def partition_for_write(clustered: DataFrame, scattered: DataFrame) -> DataFrame:
    """Union clustered and rebalanced scattered rows for a ``StoredTable`` with ``laid_out`` set."""
    return clustered.unionByName(scattered.hint("rebalance", "snapshot_day"))


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session to read files in small input splits.

    Each task sorts its rows by day before writing, and snapshots are roughly 30 times larger
    in memory than on disk.
    """
    original_size = spark.conf.get(_SPLIT_SIZE_CONF, None)
    spark.conf.set(_SPLIT_SIZE_CONF, _SMALL_SPLIT_SIZE)
    try:
        yield
    finally:
        if original_size is None:
            spark.conf.unset(_SPLIT_SIZE_CONF)
        else:
            spark.conf.set(_SPLIT_SIZE_CONF, original_size)
