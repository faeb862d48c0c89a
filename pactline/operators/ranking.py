"""Top-ranked rows per group. Each task discards its lower-ranked rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pactline.functions.columns import ColumnOrName


def filter_top_ranks(
    rows: DataFrame, keys: Sequence[str], order_by: ColumnOrName, ranks: int = 1
) -> DataFrame:
    """Return the rows whose dense rank within their group is at most ``ranks``, keeping ties."""
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(order_by))
    return rows.withColumn("_rank", rank).filter(F.col("_rank") <= ranks).drop("_rank")


def greatest_row(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per group, comparing ``columns`` in order with nulls lowest."""
    # This is a sort-based aggregation. A leading hash key avoids comparing similar IDs.
    groups = rows.groupBy(F.xxhash64(*keys), *keys)
    return groups.agg(F.max(F.struct(*columns)).alias("best")).select(*keys, "best.*")
