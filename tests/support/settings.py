"""Helpers for creating Spark sessions with isolated config overrides."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from pactline.session import MAX_GROUP_ROWS

# Force the query plans used for very large tables: split every group and disable broadcast joins.
LARGE_SCALE_SETTINGS = {
    MAX_GROUP_ROWS: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
