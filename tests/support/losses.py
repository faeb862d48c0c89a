"""Fault injection that simulates executor loss in a local Spark session."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Repeatedly unregister all shuffle output, forcing Spark to partially recompute stages.

    The interval backs off exponentially so that even a slow stage eventually finishes.
    """
    spark_env = spark._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval_seconds *= 1.1

    thread = Thread(target=drop_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
