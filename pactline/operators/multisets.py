"""Multiset operations on DataFrames, where duplicate rows are significant."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labels(
    spark: SparkSession, rows: Sequence[Sequence[str]], columns: Sequence[str]
) -> DataFrame:
    """Build a small DataFrame of string labels. Union it with data to include empty groups."""
    structs = (F.struct(*map(F.lit, row)) for row in rows)
    return spark.tvf.inline(F.array(*structs)).toDF(*columns)


def row_differences(df: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between the two DataFrames.

    ``surplus`` is the count in ``df`` minus the count in ``baseline``, so it can be negative.
    """
    signed = df.withColumn("surplus", F.lit(1)).unionByName(
        baseline.withColumn("surplus", F.lit(-1))
    )
    totals = signed.groupBy(*df.columns).agg(F.sum("surplus").alias("surplus"))
    return totals.filter(F.col("surplus") != 0)
