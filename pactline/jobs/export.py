"""Globally sorted export of the daily contract history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactline.operators.joins import join_groups
from pactline.operators.multisets import union_by_name
from pactline.operators.ordered import SumBefore, has_large_group, with_window_values
from pactline.operators.packed import (
    count_unpacked_rows,
    unpack_without_shuffle,
    unpack_with_daily_values,
)
from pactline.plans.daily.history import (
    HISTORY_COLUMNS,
    HISTORY_DAY,
    build_history_parts,
)
from pactline.rules import DEFAULT_RULES, Rules
from pactline.session import sort_task_count
from pactline.sources.crm import Source, open_crm
from pactline.sources.scratch import materialize, materialize_all, scratch_scope
from pactline.sources.stored import resolve_output_folder, write_plain_parquet

# Spark pads part file numbers to five digits, so more files would no longer sort by name.
_MAX_FILES = 100_000


def daily_history_sorted_export(
    spark: SparkSession,
    source: Source,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Export the daily history, sorted by day descending when files are read in name order.

    Within a day, pending orders come first, followed by contracts by creation date descending.
    ``sort_position`` is the global rank, shared by tied rows. It is computed as a running sum of
    row counts per sort key, which avoids moving all rows to a single partition.
    Ranks are attached while the rows are packed, so they are shuffled only once, for the sort.
    ``output`` is a plain Parquet directory that is overwritten on each run.
    """
    output = resolve_output_folder(spark, output)
    sort_key = ["snapshot_day", "createddate"]
    with scratch_scope():
        contracts_df, orders_df = materialize_all(
            *build_history_parts(open_crm(spark, source), rules)
        )
        orders_df = orders_df.withColumnRenamed(HISTORY_DAY, "snapshot_day")
        orders_df = orders_df.withColumn("createddate", F.lit(None).cast("string"))
        history_df = union_by_name([unpack_without_shuffle(contracts_df), orders_df])
        key_counts_df = materialize(history_df.groupBy(sort_key).count())
        ranks_df = with_window_values(
            key_counts_df,
            [],
            [F.desc_nulls_first(name) for name in sort_key],
            has_large_group(key_counts_df, []),
            rows_before=SumBefore("count"),
        ).select(*sort_key, (F.col("rows_before") + 1).alias("sort_position"))
        num_files = min(
            sort_task_count(
                spark, count_unpacked_rows(contracts_df) + orders_df.count()
            ),
            _MAX_FILES,
        )
        ranked_dfs = [
            unpack_with_daily_values(
                contracts_df, ranks_df, ["createddate"], "sort_position", num_files
            ),
            join_groups(orders_df, ranks_df, sort_key),
        ]
        sorted_df = (
            union_by_name(ranked_dfs)
            .withColumnRenamed("snapshot_day", HISTORY_DAY)
            .select(*HISTORY_COLUMNS, "sort_position")
            .repartitionByRange(num_files, "sort_position", "contract_id", "orderid")
            .sortWithinPartitions("sort_position")
        )
        return write_plain_parquet(sorted_df, output)
