"""Helper for measuring shuffle write volume."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], Result]
) -> tuple[Result, int]:
    """Return the result of ``action`` and the shuffle bytes the local executor wrote as it ran."""
    metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
    counter = metrics.getSourcesByName("executor").head().METRIC_SHUFFLE_BYTES_WRITTEN()
    bytes_before = counter.getCount()
    return action(), counter.getCount() - bytes_before
