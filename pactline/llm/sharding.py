"""Corpus sharding by best-fit-decreasing bin packing, keeping each group in a single shard.

Groups of equal size are interchangeable, so packing needs only a histogram of group sizes. Spark
computes the histogram, the driver packs it, and Spark joins the groups to the placements for their
size. Sizes are rounded up to 12 significant bits, which wastes under 0.05 percent of capacity and
bounds the histogram at 110,000 rows for any corpus.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactline.functions.columns import alias_columns
from pactline.llm.balanced_tree import BalancedTree
from pactline.llm.batches import to_batch
from pactline.llm.tables import text_or_empty
from pactline.operators.joins import join_groups
from pactline.operators.ordered import SumBefore, with_window_values
from pactline.sources.scratch import materialize

Histogram = Sequence[tuple[int, int]]

_SIGNIFICANT_BITS = 12
_RANKS_PER_PAGE = 4096


class Placement(NamedTuple):
    """Assignment of ``count`` groups of one ``size``, starting at rank ``first``, to ``shard``."""

    size: int
    first: int
    count: int
    shard: int


def assign_shards(
    documents: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    row_overhead: int = 16,
) -> DataFrame:
    """Build a manifest of each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Pass either ``capacity`` in bytes, to use as few shards as the heuristic finds, or ``shards``,
    to use the smallest capacity that fits that count, which yields nearly equal shards. A row's
    size is its UTF-8 text length plus ``row_overhead``. Rows with the same ``group`` (the text by
    default) get consecutive slots in one shard; a group exceeding the capacity gets its own shard.

    Null text is treated as empty, and null group keys form one group. Every row gets a slot,
    including duplicates and rows with a null id. Groups of equal size are assigned in hash order.
    """
    manifest_cols = alias_columns(
        doc_id="doc_id", text_crc32=F.crc32(text_or_empty().cast("binary"))
    )
    df = materialize(
        documents.select(*manifest_cols, *_group_and_size(group, row_overhead))
    )
    assigned_df = materialize(
        join_groups(df, _assign_group_shards(df, capacity, shards), ["group"])
    )
    sort_cols = ["group", "doc_id", "text_crc32", "size"]
    manifest = with_window_values(
        assigned_df, ["shard"], sort_cols, True, slot=SumBefore(F.lit(1))
    )
    return manifest.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(
    documents: DataFrame,
    output: str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    row_overhead: int = 16,
) -> None:
    """Write the rows to new Parquet partitions ``shard=N``, assigned as in ``assign_shards``.

    The shard number replaces any input column named ``shard``.
    """
    df = documents.drop("shard").select(
        F.struct("*").alias("row"), *_group_and_size(group, row_overhead)
    )
    assigned_df = join_groups(df, _assign_group_shards(df, capacity, shards), ["group"])
    rebalanced_df = assigned_df.select("row.*", "shard").hint("rebalance", "shard")
    rebalanced_df.write.partitionBy("shard").parquet(output)


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[Placement]:
    """Pack ``(size, count)`` items, largest first, each into the fullest bin that can hold it."""
    bins, num_bins, placements = BalancedTree(), 0, []
    for size, count in sorted(histogram, reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, shard = bins.pop_at_least((size, 0)) or (capacity, num_bins)
            num_bins = max(num_bins, shard + 1)
            # A bin remains the best fit for as long as items of this size fit in it.
            num_to_place = min(count - num_placed, max(1, free_space // size))
            placements.append(Placement(size, num_placed, num_to_place, shard))
            num_placed += num_to_place
            if free_space > num_to_place * size:
                bins.add((free_space - num_to_place * size, shard))
    return placements


def find_min_capacity(histogram: Histogram, shards: int) -> int:
    """Search for the lowest capacity at which best-fit decreasing needs at most ``shards`` bins."""

    def fits(capacity: int) -> bool:
        return all(
            placement.shard < shards
            for placement in best_fit_decreasing(histogram, capacity)
        )

    remaining_size = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in sorted(histogram, reverse=True):
        if size * remaining_shards > remaining_size and count < remaining_shards:
            remaining_size = remaining_size - size * count
            remaining_shards = remaining_shards - count
    low = remaining_size // remaining_shards - 1
    step = precision = max(1, low // (shards << _SIGNIFICANT_BITS))
    while not fits(low + step):
        low, step = low + step, 2 * step
    while step > precision:
        step //= 2
        low += 0 if fits(low + step) else step
    return low + step


def _group_and_size(group: Column | None, row_overhead: int) -> list[Column]:
    key = text_or_empty() if group is None else group.cast("string")
    size = F.octet_length(text_or_empty()).cast("long") + row_overhead
    return alias_columns(group=F.unhex(F.sha2(key, 256)), size=size)


def _assign_group_shards(
    df: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    groups = materialize(
        df.groupBy("group").agg(_round_up_size(F.sum("size")).alias("size"))
    )
    histogram = [tuple(row) for row in groups.groupBy("size").count().collect()]
    placements = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    placements_df = df.sparkSession.createDataFrame(
        pa.table(to_batch(placements, schema))
    )

    def get_page(rank: Column) -> Column:
        """Bucket the rank to salt the join key, spreading a skewed size across many tasks."""
        return F.floor(rank / _RANKS_PER_PAGE)

    first_rank = F.col("first")
    last_rank = F.col("first") + F.col("count") - 1
    pages = placements_df.withColumn(
        "page", F.explode(F.sequence(get_page(first_rank), get_page(last_rank)))
    )
    ranked_df = with_window_values(
        groups, ["size"], ["group"], True, rank=SumBefore(F.lit(1))
    )
    joined_df = ranked_df.withColumn("page", get_page(F.col("rank"))).join(
        pages, ["size", "page"]
    )
    return joined_df.filter(F.col("rank").between(first_rank, last_rank)).select(
        "group", F.col("shard").cast("int").alias("shard")
    )


def _round_up_size(size: Column) -> Column:
    size = F.greatest(size, F.lit(1))
    unit = F.pow(
        2, F.greatest(F.length(F.bin(size)) - _SIGNIFICANT_BITS, F.lit(0))
    ).cast("long")
    return size + F.pmod(-size, unit)
